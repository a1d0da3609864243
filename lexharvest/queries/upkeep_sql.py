"""DuckDB SQL for the store audits and the expected store state after each maintenance job."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import (
    BATCH,
    KEY,
    LAST_ID,
    LAST_LINK_ID,
    OVERSIZE,
    STORED,
    same_key,
    strip_whitespace,
)

_UNLINKED = "regulations r ANTI JOIN regulations_component l ON l.regulations_id = r.id"

LINK_INTEGRITY_AUDIT = f"""
SELECT 'orphan_link' AS problem, id, regulations_id FROM regulations_component
WHERE regulations_id IS NOT NULL AND regulations_id NOT IN (SELECT id FROM regulations)
UNION ALL
SELECT 'null_parent', id, regulations_id FROM regulations_component WHERE regulations_id IS NULL
UNION ALL
SELECT 'null_component', id, regulations_id FROM regulations_component WHERE components_id IS NULL
UNION ALL
SELECT 'repeated_link', id, regulations_id FROM regulations_component
WHERE regulations_id IS NOT NULL AND components_id IS NOT NULL
QUALIFY id > min(id) OVER (PARTITION BY regulations_id, components_id)
UNION ALL
SELECT 'unlinked_parent', id, id FROM {_UNLINKED}
"""

RECLASSIFY_STORE = """
SELECT id, matched_keyword, code AS rtype_id, rtype_id AS stored_rtype_id,
    code IS DISTINCT FROM classified.rtype_id AS differs
FROM (SELECT *,
          CASE WHEN contains(lower(title), 'resolución') THEN 'resolución'
               WHEN contains(lower(title), 'resolucion') THEN 'resolucion'
               WHEN contains(lower(title), 'decreto') THEN 'decreto' END AS matched_keyword,
          CASE WHEN matched_keyword LIKE 'resoluci%' THEN 15 ELSE 14 END AS code
      FROM regulations) classified
"""

DOCUMENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE stored AS (SELECT * FROM ({STORED}) WHERE entity IS NOT NULL),
stars AS (
    SELECT id, min(id) OVER (PARTITION BY entity, external_link) AS hub
    FROM stored WHERE external_link <> ''
    UNION
    SELECT id, min(id) OVER (PARTITION BY entity, title, created_at)
    FROM stored WHERE title <> '' AND created_at IS NOT NULL
),
edges AS (SELECT id AS here, hub AS there FROM stars UNION SELECT hub, id FROM stars),
reached AS (
    SELECT id, id AS origin FROM regulations WHERE id NOT IN (SELECT id FROM stars WHERE hub < id)
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = id
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id
"""

CITATION = r"modifica (?:el|la) (\pL+ [0-9]+ de [0-9]{4})"

AMENDMENT_CHAINS = f"""
WITH RECURSIVE direct AS (
    SELECT r.id, min(older.id) AS amends_id
    FROM regulations r LEFT JOIN regulations older
        ON older.entity = r.entity AND older.created_at < r.created_at
        AND lower({strip_whitespace("older.title")})
            = nullif(regexp_extract(lower(r.summary), '{CITATION}', 1), '')
    GROUP BY r.id
),
chains AS (
    SELECT id, amends_id, id AS root_id, 0 AS hops FROM direct WHERE amends_id IS NULL
    UNION ALL
    SELECT d.id, d.amends_id, root_id, hops + 1 FROM direct d JOIN chains c ON d.amends_id = c.id
)
SELECT * FROM chains
"""

REPAIR_MISSING_LINKS = f"""
SELECT {LAST_LINK_ID} + row_number() OVER (ORDER BY id DESC) AS link_id, id AS regulations_id,
    7 AS components_id
FROM {_UNLINKED}
"""

COMPACT_STORED_DUPLICATES = f"""
WITH homes AS (
    SELECT id, min(id) OVER document AS home, count(*) OVER document - 1 AS copies_removed
    FROM ({STORED}) WINDOW document AS (PARTITION BY {KEY})
),
links AS (
    SELECT DISTINCT home, components_id
    FROM regulations_component l JOIN homes ON l.regulations_id = homes.id
)
SELECT r.id, entity, title, copies_removed, count(links.home) AS link_count,
    string_agg(components_id, ', ' ORDER BY components_id) AS component_ids
FROM regulations r JOIN homes ON homes.id = r.id AND homes.home = r.id
LEFT JOIN links ON links.home = r.id
GROUP BY ALL
"""

UPSERT_CHANGED_SUMMARIES = f"""
WITH winners AS (
    SELECT * FROM ({BATCH}) WHERE NOT {OVERSIZE}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY received_at DESC, record_id DESC) = 1
),
updates AS (
    SELECT s.id, w.summary, received_at FROM ({STORED}) s JOIN winners w ON {same_key("s", "w")}
    WHERE w.summary IS NOT NULL AND w.summary IS DISTINCT FROM s.summary
        AND (s.update_at IS NULL OR s.update_at < received_at)
)
SELECT id, 'unchanged' AS merge_action, entity, title, summary, update_at
FROM regulations ANTI JOIN updates USING (id)
UNION ALL
SELECT id, 'updated', entity, title, updates.summary, received_at
FROM regulations JOIN updates USING (id)
UNION ALL
SELECT {LAST_ID} + row_number() OVER (ORDER BY record_id), 'inserted', entity, title, summary,
    received_at
FROM winners w ANTI JOIN ({STORED}) s ON {same_key("s", "w")}
"""
