SELECT asin, brand, title, price, update_id FROM latest_updates WHERE NOT delisted
UNION ALL
SELECT asin, brand, title, price, NULL FROM staged_catalog ANTI JOIN latest_updates USING (asin)
