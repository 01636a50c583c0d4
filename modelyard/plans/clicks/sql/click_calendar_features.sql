SELECT click_id,
    (isodow(click_time) - 1)::INT AS dow,
    dayofyear(click_time)::INT AS doy,
    (day(last_day(click_time)) - day(click_time))::INT AS days_to_month_end,
    hour(click_time)::INT AS hod
FROM ad_clicks
