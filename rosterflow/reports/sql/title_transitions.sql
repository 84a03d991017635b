SELECT a.title AS from_title, b.title AS to_title, count(*) AS moves,
    count(DISTINCT a.name) AS people,
    count(*) FILTER (a.branch_id <> b.branch_id) AS branch_changes,
    count(*) FILTER (b.salary > a.salary) AS raises,
    (sum(b.salary) - sum(a.salary))::DECIMAL(28, 2) AS total_change
FROM position_history a
JOIN position_history b ON b.name = a.name AND b.start_date = a.end_date + 1
GROUP BY from_title, to_title
