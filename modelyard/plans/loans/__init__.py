"""Exploratory data analysis of microloans, organized by report section."""
