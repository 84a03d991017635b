WITH RECURSIVE links AS (
    SELECT from_title, to_title FROM title_transitions WHERE people >= 2 AND from_title <> to_title
), chains (from_title, to_title, moves, next_title) AS (
    SELECT from_title, to_title, 1, to_title FROM links
    UNION
    SELECT c.from_title, l.to_title, moves + 1, next_title
    FROM chains c
    JOIN links l ON l.from_title = c.to_title
    WHERE moves < (SELECT count(DISTINCT to_title) FROM links)
)
SELECT from_title, to_title, min(moves) AS fewest_moves,
    first(next_title ORDER BY moves, next_title) AS next_title
FROM chains
WHERE from_title <> to_title
GROUP BY from_title, to_title
