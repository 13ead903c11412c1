-- uses: facts_by_history
WITH offers AS (
    SELECT DISTINCT ON (upc_normalized, vendor) *
    FROM facts_by_history
    WHERE history = 'feed' AND is_usable AND ltrim(upc_normalized, '0') <> ''
    ORDER BY observed_at DESC, current_price
)
SELECT DISTINCT ON (upc_normalized)
    upc_normalized, count(*) OVER barcode AS vendors, vendor AS best_vendor,
    current_price AS best_price, observed_at, max(current_price) OVER barcode AS highest_price
FROM offers
WINDOW barcode AS (PARTITION BY upc_normalized)
ORDER BY current_price, vendor
