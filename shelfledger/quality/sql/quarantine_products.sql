SELECT *,
    CASE WHEN id IS NULL THEN 'null_id' WHEN vendor IS NULL THEN 'null_vendor'
        WHEN contains(vendor, '://') THEN 'url_in_vendor'
        WHEN contains(vendor, ':') THEN 'time_in_vendor' END AS reason
FROM raw_product
WHERE reason IS NOT NULL
