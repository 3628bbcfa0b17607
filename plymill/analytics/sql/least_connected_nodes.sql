-- For a symmetric relation links (a, b) that also links every node to itself: each node's component.
WITH RECURSIVE labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels AS changed
    JOIN links ON links.a = changed.node
    JOIN recurring.labels AS held ON held.node = links.b
    WHERE changed.label < held.label
    GROUP BY links.b
)
SELECT node, label, count(*) OVER (PARTITION BY label) AS size FROM labels
