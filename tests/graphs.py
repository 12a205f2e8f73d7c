"""Small hand-built deliveries with known answers.

Ids carry no kind prefix on purpose: nothing may parse them.
"""

from __future__ import annotations

import datetime as dt

NODE_SCHEMA = ("line_id bigint, batch int, id string, name string, kind string, source string, "
               "url string, description string, received_at timestamp")
EDGE_SCHEMA = ("line_id bigint, batch int, source string, metaedge string, target string, "
               "evidence string, asserted_at timestamp, received_at timestamp")

T0 = dt.datetime(2024, 1, 1)

# (id, name, kind) in delivery order.
NODES = [
    ("dis1", "crohn's disease", "Disease"),
    ("dis2", "non-small cell tumor", "Disease"),
    ("dis3", None, "Disease"),
    ("dis4", "crohn's disease", "Disease"),
    ("cmp1", "aspirin", "Compound"),
    ("cmp2", "aspirin", "Compound"),
    ("cmp3", "ZINC", "Compound"),
    ("cmp4", "5-fluoro agent", "Compound"),
    ("cmp5", "same way", "Compound"),
    ("cmp6", "5-fluoro agent", "Compound"),
    ("cmp7", "binder", "Compound"),
    ("gen1", "A1BG", "Gene"),
    ("gen2", "HLA-DRB1", "Gene"),
    ("gen3", "a1bg", "Gene"),
    ("ana1", "small intestine", "Anatomy"),
    ("ana2", "colon", "Anatomy"),
    ("cmp4", "late duplicate", "Compound"),
    (None, "no id", "Compound"),
    ("cmp8", "no kind", None),
]

# (source, metaedge, target) in delivery order; cmp9 and dis9 never arrive.
EDGES = [
    ("cmp1", "CtD", "dis1"), ("cmp1", "CtD", "dis1"), ("cmp1", "CpD", "dis1"),
    ("cmp2", "CtD", "dis1"), ("cmp3", "CpD", "dis1"), ("cmp4", "CtD", "dis2"),
    ("dis1", "DaG", "gen1"), ("dis1", "DaG", "gen2"), ("dis1", "DaG", "gen3"),
    ("dis1", "DaG", "ana1"), ("dis2", "DdG", "gen1"),
    ("dis1", "DlA", "ana1"), ("dis1", "DlA", "ana2"), ("ana1", "AuG", "gen1"),
    ("ana2", "AdG", "gen2"),
    ("cmp1", "CdG", "gen1"), ("cmp3", "CuG", "gen2"),
    ("cmp4", "CdG", "gen1"), ("cmp4", "CuG", "gen2"), ("cmp4", "CuG", "gen1"),
    ("cmp5", "CuG", "gen1"), ("cmp6", "CuG", "gen2"), ("cmp7", "CbG", "gen1"),
    ("cmp9", "CdG", "gen1"), ("cmp9", "CdG", "gen2"), ("cmp9", "CuG", "gen3"),
    ("cmp2", "CtD", "dis9"),
    ("gen1", "Gr>G", "gen2"), ("gen1", "GrG", "gen2"),
    (None, "CtD", "dis1"), ("cmp1", None, "dis1"),
]


def node_rows(spark, nodes=NODES, batch=0, first_line=0):
    rows = [(first_line + i, batch, i_d, name, kind, "curated", None, None,
             T0 + dt.timedelta(minutes=first_line + i))
            for i, (i_d, name, kind) in enumerate(nodes)]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def edge_rows(spark, edges=EDGES, batch=0, first_line=0):
    rows = [(first_line + i, batch, s, m, t, "note", T0, T0 + dt.timedelta(minutes=first_line + i))
            for i, (s, m, t) in enumerate(edges)]
    return spark.createDataFrame(rows, EDGE_SCHEMA)
