"""Taxi trip data profiling and duration prediction."""
