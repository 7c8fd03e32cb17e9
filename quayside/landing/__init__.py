"""Parsing, schema discovery and profiling for JSON files in the landing zone.

Files are named ``<entity>/[folders/]<name>``, and each contains one document of the form
``{"<entity in lower case>": {"<record key>": {"<field>": <value>}}}``. Records of the same entity
may have different fields.
"""
