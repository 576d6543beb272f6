-- Plain k-means within each `part` of `points`, from `seeds`: the `last_centres`, and each point's `nearest`.
centres AS (
    SELECT rounds_left, part, entry, centre FROM seeds
    UNION ALL
    SELECT rounds_left - 1, part, entry, list_transform(
        centre, lambda x, place: ifnull(floor(list_sum([point[place] FOR point IN members]) / len(members))::BIGINT, x)
    )
    FROM (
        SELECT rounds_left, part, entry, centre, list(point) FILTER (nearness = 1) AS members
        FROM (
            SELECT *, row_number() OVER (PARTITION BY part, vec_id ORDER BY {{llm/squared_distance}}, entry) AS nearness
            FROM centres JOIN points USING (part)
            WHERE rounds_left > 0
        )
        GROUP BY ALL
    )
),
last_centres AS (SELECT part, entry, centre FROM centres WHERE rounds_left = 0),
nearest AS (
    SELECT *, {{llm/squared_distance}} AS distance
    FROM last_centres JOIN points USING (part)
    QUALIFY row_number() OVER (PARTITION BY part, vec_id ORDER BY distance, entry) = 1
)
