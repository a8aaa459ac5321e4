"""Runnable jobs: each takes a session and a folder of raw tables.

These compose sources, cleaning and operators into the reports and stored
tables a data team schedules.
"""
