"""Ingest and summarize public incident-complaint records on Spark.

The package reads paged feed deliveries, staged CSV and raw landing files,
types them against a declared schema, loads them by report quarter into a
partitioned fact table, and publishes counts by occurrence date, precinct and
offence, plus quality and trend reports over the same tables.
"""
