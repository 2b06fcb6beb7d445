SELECT stock_item_id, stock_item_name, supplier_id, color, unit_package, outer_package, brand, size, lead_time_days, quantity_per_outer,
  is_chiller_stock, barcode, tax_rate, unit_price, recommended_retail_price, typical_weight_per_unit, marketing_comments, internal_comments,
  CASE WHEN json_valid(custom_fields) THEN CASE WHEN json_type(custom_fields, '$.CountryOfManufacture') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN custom_fields ->> '$.CountryOfManufacture' END END AS country_of_manufacture,
  CAST(NULL AS VARCHAR) AS "range", CAST(NULL AS VARCHAR) AS shelf_life
FROM stock_items
