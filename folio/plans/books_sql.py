"""Reference SQL (DuckDB dialect) for the book queries.

Each constant computes, over views ``book_catalogue`` and ``volume_files``,
what the query of the same name in ``folio.plans.books`` returns. The prefix
match is written directly as ``starts_with``, the rule the equi-join on
expanded prefixes implements.
"""

from __future__ import annotations

_FILES = """files AS (
    SELECT path, regexp_extract(path, '^([^/]*)/', 1) AS folder,
           regexp_extract(path, '^[^/]*/(.*)$', 1) AS file_name
    FROM volume_files WHERE length(content) > 0)"""

_MATCH = "f.folder = substr(c.identifier, 1, 4) AND starts_with(f.file_name, c.identifier)"

_VOLUME_NUMBER = """CASE WHEN len(string_split(file_name, '_')) = 3
          AND regexp_full_match(string_split(file_name, '_')[2], '[+-]?[0-9]+')
     THEN coalesce(try_cast(string_split(file_name, '_')[2] AS INTEGER), 0) ELSE 0 END"""

IDENTIFIER_SHARDS = "SELECT DISTINCT identifier, substr(identifier, 1, 4) AS shard FROM book_catalogue"

VOLUME_NUMBERS = f"""SELECT path, file_name, ({_VOLUME_NUMBER})::INTEGER AS number
FROM (SELECT path, regexp_extract(path, '^[^/]*/(.*)$', 1) AS file_name FROM volume_files)"""

BOOK_FILE_PAIRS = f"""WITH {_FILES}
SELECT c.identifier, f.folder, f.file_name FROM book_catalogue c JOIN files f ON {_MATCH}"""

_COUNTS = f"""{_FILES},
ids AS (SELECT DISTINCT identifier FROM book_catalogue),
matched AS (SELECT c.identifier, count(*) AS n FROM ids c JOIN files f ON {_MATCH} GROUP BY c.identifier),
counts AS (SELECT ids.identifier, coalesce(n, 0)::INTEGER AS number_of_volumes
           FROM ids LEFT JOIN matched USING (identifier))"""

VOLUMES_PER_BOOK = f"WITH {_COUNTS} SELECT identifier, number_of_volumes FROM counts"

INGEST_TOTALS = f"""WITH {_COUNTS}
SELECT count(*)::BIGINT AS books, coalesce(sum(number_of_volumes), 0)::BIGINT AS volumes
FROM book_catalogue LEFT JOIN counts USING (identifier)"""

ORPHAN_FILES = f"""WITH {_FILES},
ids AS (SELECT DISTINCT identifier FROM book_catalogue),
matched AS (SELECT DISTINCT f.path FROM ids c JOIN files f ON {_MATCH}),
unmatched AS (SELECT * FROM files WHERE path NOT IN (SELECT path FROM matched))
SELECT path, folder, file_name,
       CASE WHEN EXISTS (SELECT 1 FROM ids WHERE starts_with(unmatched.file_name, ids.identifier))
            THEN 'wrong_folder' ELSE 'no_book' END AS reason
FROM unmatched"""

CATALOGUE_PROBLEMS = """SELECT identifier, count(*)::BIGINT AS catalogue_rows,
       NOT coalesce(regexp_full_match(identifier, '[0-9]{9}'), false) AS bad_identifier,
       count(*) > 1 AS repeated
FROM book_catalogue GROUP BY identifier
HAVING NOT coalesce(regexp_full_match(identifier, '[0-9]{9}'), false) OR count(*) > 1"""

CATALOGUE_NAMES = """WITH b AS (SELECT DISTINCT ON (identifier) identifier, authors, corporate FROM book_catalogue),
e AS (SELECT identifier, 'authors' AS source, unnest(map_entries(authors)) AS kv FROM b
      UNION ALL
      SELECT identifier, 'corporate' AS source, unnest(map_entries(corporate)) AS kv FROM b)
SELECT identifier, source, kv.key AS role, generate_subscripts(kv.value, 1)::INTEGER AS position,
       unnest(kv.value) AS name
FROM e"""

IMAGE_INDEX = """WITH b AS (SELECT DISTINCT ON (identifier) identifier, imgs FROM book_catalogue),
v AS (SELECT identifier, unnest(map_entries(imgs)) AS kv FROM b),
p AS (SELECT identifier, kv.key AS volume, unnest(map_entries(kv.value)) AS pv FROM v)
SELECT identifier, volume, pv.key AS page,
       CASE WHEN regexp_full_match(volume, '[0-9]+') THEN try_cast(volume AS INTEGER) END AS volume_number,
       CASE WHEN regexp_full_match(pv.key, '[0-9]+') THEN try_cast(pv.key AS INTEGER) END AS page_number,
       generate_subscripts(pv.value, 1)::INTEGER AS position, unnest(pv.value) AS image_id
FROM p"""
