WITH origin AS (SELECT stock_item_id, CASE WHEN json_valid(custom_fields) THEN CASE WHEN json_type(custom_fields, '$.CountryOfManufacture') = 'VARCHAR' THEN custom_fields ->> '$.CountryOfManufacture' END END AS origin FROM stock_items)
SELECT si.stock_item_id, si.stock_item_name FROM stock_items si JOIN origin ON origin.stock_item_id = si.stock_item_id
WHERE lower(rtrim(origin.origin, ' ')) = 'elthera'
