SELECT * EXCLUDE (n_links) FROM ({{llm/near_duplicates_with_links}})
