-- uses: commodity_ranking
SELECT item, baskets FROM commodity_ranking WHERE top_item_flag
