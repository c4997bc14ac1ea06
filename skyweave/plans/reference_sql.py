"""Pieces shared by the DuckDB reference SQL of the queries.

Each query's reference SQL states its result over the stored tables, registered
as views under their own names, so tests can compare the Spark plan with an
independent engine. The grid formula below is the one in
:mod:`skyweave.functions.grid`, written out in SQL.
"""

AS_OF_SQL = "TIMESTAMPTZ '2026-02-10 00:00:00+00'"


def cell_sql(lat: str, lon: str) -> str:
    """SQL for the default grid's cell id of (lat, lon), NULL when invalid."""
    x = f"(6371.0088 * cos(radians(37.5)) * radians({lon}))"
    y = f"(6371.0088 * sin(radians({lat})) / cos(radians(37.5)))"
    qf = f"(({x} * sqrt(3) / 3 - {y} / 3) / 3.729)"
    rf = f"(({y} * 2 / 3) / 3.729)"
    sf = f"(-{qf} - {rf})"
    q, r, s = f"floor({qf} + 0.5)", f"floor({rf} + 0.5)", f"floor({sf} + 0.5)"
    dq, dr, ds = f"abs({q} - {qf})", f"abs({r} - {rf})", f"abs({s} - {sf})"
    qwin = f"({dq} > {dr} AND {dq} > {ds})"
    qq = f"CASE WHEN {qwin} THEN -{r} - {s} ELSE {q} END"
    rr = f"CASE WHEN {qwin} THEN {r} WHEN {dr} > {ds} THEN -{q} - {s} ELSE {r} END"
    valid = valid_sql(lat, lon)
    return (f"CASE WHEN {valid} THEN '6_' || CAST(CAST({qq} AS BIGINT) AS VARCHAR) || '_' || "
            f"CAST(CAST({rr} AS BIGINT) AS VARCHAR) END")


def valid_sql(lat: str, lon: str) -> str:
    return (f"(coalesce(isfinite({lat}) AND isfinite({lon}) AND {lat} BETWEEN -90 AND 90 "
            f"AND {lon} BETWEEN -180 AND 180, false))")


def label_counts_sql(payload: str) -> str:
    """``weather[0].main`` as text, NULL for non-JSON payloads or a missing label."""
    return f"(CASE WHEN json_valid({payload}) THEN json_extract_string({payload}, '$.weather[0].main') END)"


def label_report_sql(payload: str) -> str:
    main = f"json_extract({payload}, '$.weather[0].main')"
    return (f"(CASE WHEN json_valid({payload}) AND json_type({main}) = 'VARCHAR' "
            f"AND json_extract_string({payload}, '$.weather[0].main') <> '' "
            f"THEN json_extract_string({payload}, '$.weather[0].main') ELSE 'Unknown' END)")


def temp_sql(payload: str) -> str:
    return number_sql(payload, "main.temp")


def number_sql(payload: str, path: str) -> str:
    """A JSON number at a path of the payload as a double, else NULL."""
    t = f"json_extract({payload}, '$.{path}')"
    return (f"(CASE WHEN json_valid({payload}) AND json_type({t}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST({t} AS DOUBLE) END)")


def pct_sql(part: str, total: str) -> str:
    """100 * part / total to one decimal, exact ties to even, in integer arithmetic."""
    num = f"({part} * 1000)"
    q = f"({num} // {total})"
    rem2 = f"(2 * ({num} - {q} * {total}))"
    return (f"(CAST(CASE WHEN {rem2} > {total} OR ({rem2} = {total} AND {q} % 2 = 1) "
            f"THEN {q} + 1 ELSE {q} END AS DOUBLE) / 10)")
