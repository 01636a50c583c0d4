SELECT image_id,
    list_transform(range(28),
        lambda r: list_transform(pixels[28 * r + 1:28 * r + 28], lambda x: (x / 255)::FLOAT)) AS grid,
    list_transform(pixels, lambda x: (x / 255 * 2 - 1)::FLOAT) AS signed_pixels,
    CASE WHEN digit BETWEEN 0 AND 9 THEN list_transform(range(10), lambda d: (d = digit)::INT) END AS one_hot
FROM digit_images
WHERE len(pixels) = 784
