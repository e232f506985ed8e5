"""The reports, one module per subject area.

Every function takes a :class:`haulkpi.sources.Tables` (plus parameters) and
returns a lazy DataFrame; nothing is collected to the Spark driver. Constants
ending in ``_SQL`` state the same result in DuckDB SQL over the raw tables and
serve as the reference the tests compare against.
"""
