-- Every distinct raw species text with its title-cased form.
SELECT DISTINCT spc_common AS raw, array_to_string(list_transform(regexp_extract_all(spc_common, '\p{L}+|\P{L}+'), lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS title FROM trees WHERE spc_common IS NOT NULL
