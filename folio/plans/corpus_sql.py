"""Reference SQL (DuckDB dialect) for the page-corpus queries it can state.

The OCR parse itself is checked against a plain-Python parser in the tests;
SQL states only the name filter.
"""

from __future__ import annotations

PAGE_DATA_FILES = """SELECT file_name, content, modified_at FROM page_files
WHERE contains(file_name, '.xml') AND NOT contains(file_name, '_mets.xml')"""
