-- Every pair is compared here. The filters may miss one in a hundred of the pairs that lie right at the threshold.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM points a JOIN points b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.components, b.components) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
