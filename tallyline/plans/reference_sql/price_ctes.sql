-- The price list in DuckDB: sheet slices, renames, replacements, Unicode trim, factory fallback.
cells AS (SELECT DISTINCT ON (sheet, row_no) * FROM price_cells),
slice AS (
  SELECT lc.link_id, c.row_no, c.cells[1] AS raw_sku, c.cells[3] AS cost, c.cells[4] AS postage, c.cells[7] AS price,
         c.cells[11] AS factory, lc.fac_name, lc.rename_cols, lc.replace_char
  FROM cells c JOIN link_config lc ON c.sheet = lc.sheet AND c.row_no BETWEEN lc.start_row + 1 AND lc.end_row
),
aliased AS (
  SELECT *, coalesce(list_filter(coalesce(rename_cols, []), lambda r: r.from_name = raw_sku)[1].to_name, raw_sku) AS aliased
  FROM slice
),
normalized AS (
  SELECT *, regexp_replace(
      list_reduce(list_concat([{'find': NULL::VARCHAR, 'replace_with': aliased}],
                              list_filter(coalesce(replace_char, []), lambda r: r.find IS NOT NULL AND length(r.find) > 0)),
                  lambda acc, r: {'find': NULL::VARCHAR, 'replace_with': replace(acc.replace_with, r.find, coalesce(r.replace_with, ''))}).replace_with,
      '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS sku
  FROM aliased
),
price_rows AS (
  SELECT link_id, row_no, sku,
    TRY_CAST(cost AS DECIMAL(18,2)) AS cost, TRY_CAST(postage AS DECIMAL(18,2)) AS postage, TRY_CAST(price AS DECIMAL(18,2)) AS price,
    CASE WHEN bool_or(coalesce(regexp_replace(factory, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') = '') OVER (PARTITION BY link_id)
      THEN fac_name ELSE factory END AS factory
  FROM normalized
),
pair_stats AS (
  SELECT link_id, sku, count(*) AS n,
    count(*) FILTER (WHERE sku IS NULL OR cost IS NULL OR postage IS NULL OR price IS NULL) AS null_rows,
    any_value(cost) AS cost, any_value(postage) AS postage, any_value(price) AS price, any_value(factory) AS factory
  FROM price_rows GROUP BY link_id, sku
),
prices AS (SELECT link_id, sku, cost, postage, price, factory FROM pair_stats WHERE n = 1 AND null_rows = 0)
