"""Exact and approximate reports on the stored records by incident, time, location, officer and subject."""
