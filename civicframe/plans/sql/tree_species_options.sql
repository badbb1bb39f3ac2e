-- Sorted distinct title-cased species for a picker.
WITH s AS (SELECT DISTINCT array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\p{L}+|\P{L}+'), lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS v FROM trees WHERE spc_common IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS position, v AS label, v AS value FROM s
