"""DataFrame operators over the booking tables, grouped by business area."""
