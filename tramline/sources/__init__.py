"""Readers for raw timetable rows, realtime documents and traffic counts."""
