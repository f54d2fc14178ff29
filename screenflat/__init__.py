"""screenflat: a Spark engine for cervical cancer screening flat tables.

It turns clinical encounter records, whose observations arrive packed in
strings, into an analysis-ready table with one row per screening-programme
encounter: decoded typed fields, patient age, and links to the patient's
previous and next encounters.  It keeps that table current through full
builds, incremental syncs and Structured Streaming, and answers the
programme's reporting questions on top of it.
"""
