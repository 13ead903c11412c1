-- uses: appended_price_rows
SELECT raw.*, is_new FROM appended_price_rows
