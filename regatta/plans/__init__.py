"""End-to-end jobs.  Each public job takes ``(spark, root)``, where ``root`` is the folder holding the tables."""
