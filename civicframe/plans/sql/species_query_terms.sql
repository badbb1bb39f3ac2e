-- Distinct species with spaces written as %20.
WITH s AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp FROM trees WHERE spc_common IS NOT NULL)
SELECT sp AS spc_common, replace(sp, ' ', '%20') AS term FROM s
