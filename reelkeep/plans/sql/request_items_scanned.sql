-- One row per person item of each write request with the request's mode and
-- the item's fields as text; an empty or unreadable request gives one row with
-- a null item number (unreadable: shape_ok false, mode null).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
r AS (SELECT request_id, route, upsert AS q, body, json_valid(body) AS ok FROM write_requests),
s AS (
  SELECT *,
    CASE WHEN ok THEN json_type(body) END AS root_t,
    CASE WHEN ok THEN json_type(body, '$.items') END AS items_t,
    CASE WHEN ok THEN json_type(body, '$.upsert') END AS up_t,
    CASE WHEN ok THEN json_extract(body, '$.items[*]') END AS items
  FROM r),
m AS (
  SELECT *,
    CASE WHEN q IS NULL THEN true
         WHEN lower(q) IN ('1', 'true', 't', 'yes', 'y', 'on') THEN true
         WHEN lower(q) IN ('0', 'false', 'f', 'no', 'n', 'off') THEN false END AS single_mode,
    CASE WHEN up_t IS NULL THEN true
         WHEN up_t = 'BOOLEAN' THEN json_extract_string(body, '$.upsert') = 'true' END AS batch_mode
  FROM s),
k AS (
  SELECT request_id, route,
    CASE WHEN route = '/name_basics' AND root_t = 'OBJECT' AND single_mode IS NOT NULL THEN [CAST(body AS JSON)]
         WHEN route = '/name_basics/batch' AND root_t = 'OBJECT' AND items_t = 'ARRAY' AND batch_mode IS NOT NULL
              AND coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT')), true)
         THEN items END AS its,
    CASE WHEN route = '/name_basics' THEN single_mode ELSE batch_mode END AS mode
  FROM m)
SELECT k.request_id, k.route, CAST(x.item_no AS INTEGER) AS item_no,
  CASE WHEN k.its IS NOT NULL THEN k.mode END AS upsert, k.its IS NOT NULL AS shape_ok,
  json_extract_string(x.item, '$.nconst') AS nconst, json_extract_string(x.item, '$.primaryName') AS primaryname,
  json_extract_string(x.item, '$.birthYear') AS birthyear, json_extract_string(x.item, '$.deathYear') AS deathyear
FROM k LEFT JOIN LATERAL (SELECT unnest(k.its) AS item, generate_subscripts(k.its, 1) AS item_no) AS x ON true
