-- One row per item of each person's profession list: split on commas, items
-- stripped, empty items dropped, positions counted from 1 over kept items.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
lists AS (
  SELECT line_no, CASE WHEN trim(primaryProfession, w) IN ('\N', '') THEN NULL
                       ELSE trim(primaryProfession, w) END AS l
  FROM name_feed, ws),
pieces AS (
  SELECT line_no, trim(unnest(string_split(l, ',')), (SELECT w FROM ws)) AS item,
         generate_subscripts(string_split(l, ','), 1) AS raw_pos
  FROM lists WHERE l IS NOT NULL)
SELECT line_no, CAST(row_number() OVER (PARTITION BY line_no ORDER BY raw_pos) AS INTEGER) AS pos, item
FROM pieces WHERE item <> ''
