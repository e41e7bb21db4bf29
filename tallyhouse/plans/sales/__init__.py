"""Ticket sales, one row per sale with ``date``, ``origin``, ``travel_class`` and ``sales`` (the sale amount)."""
