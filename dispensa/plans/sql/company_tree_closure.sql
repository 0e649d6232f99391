-- Every ancestor of every company-tree node with its least depth, by recursion.
WITH RECURSIVE walk(unit_id, ancestor_id, depth) AS (
  SELECT unit_id, parent_id, 1 FROM business_units WHERE parent_id IS NOT NULL
  UNION
  SELECT w.unit_id, b.parent_id, w.depth + 1 FROM walk w JOIN business_units b ON b.unit_id = w.ancestor_id
  WHERE b.parent_id IS NOT NULL AND w.depth < 100)
SELECT unit_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE unit_id <> ancestor_id GROUP BY ALL
