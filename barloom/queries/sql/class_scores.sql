-- One row per validation row and class.
SELECT *, generate_subscripts(scores, 1)::INT AS class_no, unnest(scores) + 0.0 AS score
FROM scored_rows
