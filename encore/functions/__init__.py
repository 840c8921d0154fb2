"""Column expressions shared by the jobs."""

from encore.functions.columns import odd_track_id, odd_user_id, power_of_two_bucket

__all__ = ["odd_track_id", "odd_user_id", "power_of_two_bucket"]
