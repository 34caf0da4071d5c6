"""Whole queries and jobs: functions of a session and input paths."""
