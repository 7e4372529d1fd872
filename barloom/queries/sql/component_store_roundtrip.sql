WITH parts AS (
    SELECT coin, unnest(centres) AS centre FROM stored_centres
    UNION ALL BY NAME
    SELECT coin, tree_no, unnest(nodes, recursive := true) FROM stored_trees
    UNION ALL BY NAME
    SELECT coin, horizon, unnest(terms).weight AS weight FROM stored_classifiers
)
SELECT coin AS symbol, count(centre) AS n_centres, count(DISTINCT tree_no) AS n_trees,
    count(tree_no) AS n_nodes, count(weight) AS n_terms,
    coalesce(sum(abs(centre)), 0) AS centre_mass,
    coalesce(sum(abs(threshold)), 0) AS threshold_mass,
    coalesce(sum(abs(weight)), 0) AS weight_mass,
    list_sort(list_distinct(list(feature))) AS forest_features,
    list_sort(list_distinct(list(horizon))) AS horizons
FROM parts
GROUP BY coin
