WITH chains AS {{hierarchy_closure}}
SELECT there.root_bu_id AS bu_id, min(there.bu_id) AS group_id, count(*) AS group_size
FROM chains there JOIN chains back ON back.root_bu_id = there.bu_id AND back.bu_id = there.root_bu_id
GROUP BY there.root_bu_id
HAVING count(*) > 1
