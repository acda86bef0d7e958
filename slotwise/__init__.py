"""slotwise: booking and scheduling data processing for spa salons on Apache Spark.

The library reads nine booking tables (roles, users, salons, masters, services,
offerings, schedule slots, appointments and reviews) plus three raw request
feeds, and answers catalog, schedule, booking, review and data-quality
questions over whole tables as DataFrame and Structured Streaming jobs.
"""

__all__ = ["schema"]
