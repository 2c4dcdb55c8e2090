"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, over the input tables registered as views under their own names.
The test suite compares each job with its statement here."""

from __future__ import annotations

# Base names matching the default glob 'consulta_cand*.*', in path order.
CANDIDATE_FILES_IN_PATH_ORDER = r"""
SELECT path
FROM cand_files
WHERE regexp_full_match(regexp_replace(path, '^.*/', ''), 'consulta_cand.*\..*')
ORDER BY path
"""

# The same files numbered from 1 in path order.
NUMBERED_CANDIDATE_FILES = rf"""
SELECT CAST(row_number() OVER (ORDER BY path) AS BIGINT) AS id, path
FROM ({CANDIDATE_FILES_IN_PATH_ORDER}) AS manifest
"""

# Numbered files named like YEAR_UF.txt, split into their parts.
PARSED_CANDIDATE_FILES = rf"""
SELECT id, 'br' AS country, 'tse' AS authority, 'candidatos' AS data_group,
       regexp_extract(path, '(\d\d\d\d)_(..).txt$', 1) AS year,
       regexp_extract(path, '(\d\d\d\d)_(..).txt$', 2) AS state,
       regexp_replace(path, '^.+/', '') AS data_item
FROM ({NUMBERED_CANDIDATE_FILES}) AS numbered
WHERE regexp_matches(path, '(\d\d\d\d)_(..).txt$')
"""

# Older labelling of the parsed files, keeping the full path.
LEGACY_PATH_STYLE_CATALOG = rf"""
SELECT p.id, 'br;' || lower(p.state) || ':tse:candidatos:' || p.year AS label,
       p.year, 'BR' AS country, p.state, n.path AS file,
       'http://repositorio.example.org/eleicoes/candidatos' AS isBasedOnUrl
FROM ({PARSED_CANDIDATE_FILES}) AS p
JOIN ({NUMBERED_CANDIDATE_FILES}) AS n ON n.id = p.id
"""

# Older labelling from the legacy file list (base names 'consulta_cand_*.txt').
LEGACY_FILE_STYLE_CATALOG = r"""
WITH names AS (
  SELECT regexp_replace(path, '^.+/', '') AS filename FROM cand_files
  WHERE regexp_full_match(regexp_replace(path, '^.+/', ''), 'consulta_cand_.*\.txt')
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY filename) AS BIGINT) AS id, filename FROM names
)
SELECT 'br:tse:' || regexp_replace(filename, '\.\w{3,4}$', '') AS label,
       id AS file_id,
       'http://repositorio.example.org/eleicoes/candidatos' AS urlref,
       filename AS file
FROM numbered
"""

# Flat view of the stored catalog.
FLAT_SOURCE_CATALOG = r"""
SELECT CAST(id AS BIGINT) AS source_id, label AS urn,
       json_extract_string(info, '$.data_item') AS data_item,
       json_extract_string(info, '$.isBasedOnUrl') AS isBasedOnUrl
FROM source_registry
ORDER BY source_id
"""

# Source ids of each stored person's JSON info, as integers.
PERSON_SOURCE_ID_LISTS = r"""
SELECT id,
       CASE WHEN json_array_length(json_extract(info, '$.source_ids')) > 0
            THEN CAST(json_extract_string(info, '$.source_ids[*]') AS BIGINT[]) END AS source_ids
FROM person_registry
"""

# CPFs of each stored person's JSON info, as texts.
PERSON_CPF_LISTS = r"""
SELECT id,
       CASE WHEN json_array_length(json_extract(info, '$.vatid_cpfs')) > 0
            THEN json_extract_string(info, '$.vatid_cpfs[*]') END AS vatid_cpfs
FROM person_registry
"""

# Sorted distinct source ids, with one trailing NULL kept or dropped.
NORMALIZED_SOURCE_ID_LISTS = rf"""
SELECT id,
       CASE WHEN source_ids IS NULL THEN NULL
            WHEN list_count(source_ids) < len(source_ids)
              THEN list_append(list_sort(list_distinct(source_ids)), NULL)
            ELSE list_sort(list_distinct(source_ids)) END AS source_ids,
       CASE WHEN len(list_distinct(source_ids)) > 0 THEN list_sort(list_distinct(source_ids)) END
         AS source_ids_no_nulls
FROM ({PERSON_SOURCE_ID_LISTS}) AS u
"""

# Stored persons per first word of the name.
STORED_FIRST_NAME_COUNTS = r"""
SELECT regexp_replace(name, '(?s)\s.+$', '') AS word, count(*) AS freq
FROM person_registry
GROUP BY 1
ORDER BY 1
"""

# Stored persons per contributing source.
STORED_SOURCE_COUNTS = rf"""
SELECT CAST(s AS BIGINT) AS source_id, count(*) AS n
FROM (SELECT id, list_distinct(source_ids) AS ids FROM ({PERSON_SOURCE_ID_LISTS}) AS u) AS d,
     unnest(d.ids) AS t(s)
GROUP BY 1
ORDER BY n DESC, source_id
"""

# Stored persons per source with the source's label, least used first.
LABELLED_STORED_SOURCE_COUNTS = rf"""
SELECT f.source_id, f.n, s.label
FROM ({STORED_SOURCE_COUNTS}) AS f
JOIN source_registry AS s ON s.id = f.source_id
ORDER BY f.n, f.source_id
"""

# Both summary tables of the stored persons in one listing.
STORED_SUMMARIES = rf"""
SELECT 'first_name' AS summary, word AS item, freq AS n FROM ({STORED_FIRST_NAME_COUNTS}) AS a
UNION ALL
SELECT 'source' AS summary, CAST(source_id AS VARCHAR) AS item, n FROM ({STORED_SOURCE_COUNTS}) AS b
"""

# Violations of each rule of the stored source and person tables.
STORED_TABLE_RULE_VIOLATIONS = r"""
WITH dup_source_id AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM source_registry WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
dup_label AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM source_registry WHERE label IS NOT NULL GROUP BY label HAVING count(*) > 1)),
dup_person_id AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM person_registry WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
dup_pair AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM person_registry WHERE name IS NOT NULL AND birthdate IS NOT NULL GROUP BY name, birthdate HAVING count(*) > 1)),
dup_cpf AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM person_registry WHERE vatid_cpf IS NOT NULL GROUP BY vatid_cpf HAVING count(*) > 1)),
orphans AS (SELECT count(*) AS v FROM person_registry p WHERE p.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM source_registry s WHERE s.id = p.source_id))
SELECT 'source' AS table_name, 'primary_key_id' AS rule, CAST(v AS BIGINT) AS violations FROM dup_source_id
UNION ALL SELECT 'source', 'unique_label', CAST(v AS BIGINT) FROM dup_label
UNION ALL SELECT 'person', 'primary_key_id', CAST(v AS BIGINT) FROM dup_person_id
UNION ALL SELECT 'person', 'not_null_source_id', CAST(count(*) AS BIGINT) FROM person_registry WHERE source_id IS NULL
UNION ALL SELECT 'person', 'not_null_name', CAST(count(*) AS BIGINT) FROM person_registry WHERE name IS NULL
UNION ALL SELECT 'person', 'not_null_birthdate', CAST(count(*) AS BIGINT) FROM person_registry WHERE birthdate IS NULL
UNION ALL SELECT 'person', 'unique_name_birthdate', CAST(v AS BIGINT) FROM dup_pair
UNION ALL SELECT 'person', 'unique_vatid_cpf', CAST(v AS BIGINT) FROM dup_cpf
UNION ALL SELECT 'person', 'foreign_key_source_id', CAST(v AS BIGINT) FROM orphans
"""

# CPF assignment of the stored persons: a CPF is assigned when a person lists
# exactly one and no other person lists it.
STORED_CPF_ASSIGNMENT = rf"""
WITH lists AS (
  SELECT id, coalesce(list_distinct(vatid_cpfs), []) AS cpfs FROM ({PERSON_CPF_LISTS}) AS u
), claims AS (
  SELECT c AS cpf, count(*) AS n FROM lists, unnest(lists.cpfs) AS t(c) GROUP BY 1
)
SELECT l.id,
       CASE WHEN len(l.cpfs) = 1 AND coalesce(k.n, 0) < 2 THEN l.cpfs[1] END AS vatid_cpf,
       CASE WHEN len(l.cpfs) >= 2 THEN 'multiple'
            WHEN len(l.cpfs) = 1 AND k.n >= 2 THEN 'shared'
            WHEN len(l.cpfs) = 1 THEN 'assigned' END AS cpf_status
FROM lists AS l
LEFT JOIN claims AS k ON len(l.cpfs) = 1 AND k.cpf = l.cpfs[1]
"""
