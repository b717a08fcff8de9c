-- uses: item_lines
SELECT household_key, basket_id, day_no, product_id, item, department FROM item_lines
