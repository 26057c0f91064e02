"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes one query's result over the raw tables, registered as
views under their table names, independently of the Spark code: the labelling
rule, for instance, is written as per-table aggregates joined to the patient
universe, where the Spark job uses one union and one aggregation. Tests run
both and compare. :data:`REFERENCE_SQL` maps query names to their SQL.
"""

from __future__ import annotations

from cohort_engine.criteria.diabetes import (
    ABNORMAL_LABS,
    DM_RELATED_DX,
    DM_RELATED_DX_FILE,
    T1DM_DX,
    T1DM_MED,
    T2DM_DX,
    T2DM_MED,
)

# Unicode white space, as Java's (?U)\s sees it.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ](([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_FEED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}([0-9]{2})?)$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(x)})"


def _number(x: str) -> str:
    t = _strip(f"replace({x}, ',', '')")
    return (
        f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) END)"
    )


def _instant(x: str) -> str:
    date = f"regexp_extract({x}, '{_INSTANT}', 1)"
    time = f"regexp_extract({x}, '{_INSTANT}', 2)"
    zone = f"regexp_extract({x}, '{_INSTANT}', 4)"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' "
        f"WHEN length({zone}) = 3 THEN {zone} || ':00' "
        f"WHEN length({zone}) = 5 THEN substr({zone}, 1, 3) || ':' || substr({zone}, 4, 2) "
        f"ELSE {zone} END)"
    )
    clock = f"(CASE WHEN {time} = '' THEN '00:00:00' ELSE {time} END)"
    text = f"{date} || 'T' || {clock} || {offset}"
    return (
        f"(CASE WHEN regexp_matches({x}, '{_INSTANT}') "
        f"THEN (TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def _in(values) -> str:
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in sorted(set(values)))
    return f"({quoted})"


DIAGNOSIS_EVENTS_SQL = (
    f"SELECT e.member_id AS patient_id, {_instant('e.encounter_datetime')} AS ts, d.code_id AS code "
    "FROM encounter_dx d JOIN encounters e ON d.encounter_id = e.encounter_id"
)
MEDICATION_EVENTS_SQL = (
    f"SELECT member_id AS patient_id, {_instant('order_date')} AS ts, {_norm('drug_name')} AS medicine "
    "FROM medication_orders"
)
LAB_EVENTS_SQL = (
    "SELECT * FROM (SELECT member_id AS patient_id, "
    f"{_instant('date_resulted')} AS ts, {_norm('result_name')} AS result_name, "
    f"{_number('numeric_result')} AS value FROM lab_results) WHERE value IS NOT NULL"
)

_ABNORMAL = " OR ".join(
    f"(result_name = '{n}' AND value {'>=' if inc else '>'} {t})" for n, t, inc in dict.fromkeys(ABNORMAL_LABS)
)
ABNORMAL_SQL = f"(({_ABNORMAL}) AND NOT isnan(value))"

_EVENTS = f"dx AS ({DIAGNOSIS_EVENTS_SQL}), med AS ({MEDICATION_EVENTS_SQL}), lab AS ({LAB_EVENTS_SQL})"


def _facts(dm_related=DM_RELATED_DX) -> str:
    return f"""{_EVENTS},
universe AS (
  SELECT patient_id FROM dx WHERE patient_id IS NOT NULL
  UNION SELECT patient_id FROM med WHERE patient_id IS NOT NULL
  UNION SELECT patient_id FROM lab WHERE patient_id IS NOT NULL),
dxf AS (
  SELECT patient_id, bool_or(code IN {_in(T1DM_DX)}) AS t1_dx, bool_or(code IN {_in(T2DM_DX)}) AS t2_dx,
         bool_or(code IN {_in(dm_related)} OR starts_with(code, '250.')) AS dm_dx
  FROM dx WHERE patient_id IS NOT NULL GROUP BY patient_id),
medf AS (
  SELECT patient_id, bool_or(medicine IN {_in(T1DM_MED)}) AS t1_med, bool_or(medicine IN {_in(T2DM_MED)}) AS t2_med,
         min(CASE WHEN medicine IN {_in(T1DM_MED)} THEN ts END) AS first_t1,
         min(CASE WHEN medicine IN {_in(T2DM_MED)} THEN ts END) AS first_t2
  FROM med WHERE patient_id IS NOT NULL GROUP BY patient_id),
labf AS (
  SELECT patient_id, bool_or(contains(result_name, 'glucose')) AS glucose, bool_or({ABNORMAL_SQL}) AS abnormal
  FROM lab WHERE patient_id IS NOT NULL GROUP BY patient_id),
flags AS (
  SELECT u.patient_id,
         dxf.patient_id IS NOT NULL AS in_dx, medf.patient_id IS NOT NULL AS in_med, labf.patient_id IS NOT NULL AS in_lab,
         coalesce(t1_dx, false) AS t1_dx, coalesce(t2_dx, false) AS t2_dx,
         coalesce(t1_med, false) AS t1_med, coalesce(t2_med, false) AS t2_med,
         coalesce(glucose, false) AS glucose, coalesce(abnormal, false) AS abnormal, coalesce(dm_dx, false) AS dm_dx,
         first_t1, first_t2
  FROM universe u LEFT JOIN dxf ON u.patient_id = dxf.patient_id
       LEFT JOIN medf ON u.patient_id = medf.patient_id LEFT JOIN labf ON u.patient_id = labf.patient_id),
paths AS (
  SELECT *, CASE
      WHEN t2_dx AND NOT t1_dx AND NOT t1_med THEN 1
      WHEN t2_dx AND NOT t1_dx AND t1_med AND NOT t2_med THEN 2
      WHEN t2_dx AND NOT t1_dx AND t1_med AND t2_med AND coalesce(first_t2 < first_t1, false) THEN 3 END AS case_path
  FROM flags),
labels AS (
  SELECT patient_id, CAST(CASE WHEN case_path IS NOT NULL THEN 1
      WHEN glucose AND NOT abnormal AND NOT dm_dx THEN 2 ELSE 3 END AS INTEGER) AS label, case_path
  FROM paths)"""


FACTS = _facts()

PHENOTYPE_LABELS_SQL = f"WITH {FACTS} SELECT patient_id, label FROM labels"
PHENOTYPE_LABELS_FILE_CRITERIA_SQL = (
    f"WITH {_facts([c for c in DM_RELATED_DX_FILE if not c.endswith('*')])} SELECT patient_id, label FROM labels"
)
PATIENT_UNIVERSE_SQL = f"WITH {FACTS} SELECT patient_id, in_dx, in_med, in_lab FROM flags"
PATIENT_FLAGS_SQL = (
    f"WITH {FACTS} SELECT patient_id, t1_dx, t2_dx, t1_med, t2_med, glucose, abnormal, dm_dx FROM flags"
)
COHORT_SIZES_SQL = f"""WITH {FACTS}, k AS (SELECT * FROM (VALUES (1), (2), (3)) t(label))
SELECT CAST(k.label AS INTEGER) AS label, CAST(count(l.patient_id) AS BIGINT) AS patients
FROM k LEFT JOIN labels l ON l.label = k.label GROUP BY k.label"""
CASE_PATH_COUNTS_SQL = f"""WITH {FACTS}, k AS (SELECT * FROM (VALUES (1), (2), (3)) t(path))
SELECT CAST(k.path AS INTEGER) AS path, CAST(count(p.patient_id) AS BIGINT) AS patients
FROM k LEFT JOIN paths p ON p.case_path = k.path GROUP BY k.path"""
COHORT_MEMBERS_SQL = f"WITH {FACTS} SELECT patient_id FROM labels WHERE label = 1"
OTHER_PATIENTS_SQL = f"WITH {FACTS} SELECT patient_id FROM labels WHERE label = 3"

_CANDIDATES = f"""{_EVENTS},
cand AS (
  SELECT patient_id FROM dx WHERE patient_id IS NOT NULL GROUP BY patient_id
  HAVING coalesce(bool_or(code IN {_in(T2DM_DX)}), false) AND NOT coalesce(bool_or(code IN {_in(T1DM_DX)}), false))"""
CASE_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT patient_id FROM cand"

_MEDS = f"""meds AS (
  SELECT patient_id, bool_or(medicine IN {_in(T1DM_MED)}) AS t1, bool_or(medicine IN {_in(T2DM_MED)}) AS t2,
         min(CASE WHEN medicine IN {_in(T1DM_MED)} THEN ts END) AS first_t1,
         min(CASE WHEN medicine IN {_in(T2DM_MED)} THEN ts END) AS first_t2
  FROM med WHERE patient_id IS NOT NULL GROUP BY patient_id)"""
CASE_NO_T1_MED_SQL = f"""WITH {_CANDIDATES}, {_MEDS}
SELECT c.patient_id FROM cand c LEFT JOIN meds m ON c.patient_id = m.patient_id WHERE NOT coalesce(m.t1, false)"""
CASE_T1_MED_ONLY_SQL = f"""WITH {_CANDIDATES}, {_MEDS}
SELECT c.patient_id FROM cand c JOIN meds m ON c.patient_id = m.patient_id WHERE m.t1 AND NOT coalesce(m.t2, false)"""
CASE_T2_MED_FIRST_SQL = f"""WITH {_CANDIDATES}, {_MEDS}
SELECT c.patient_id FROM cand c JOIN meds m ON c.patient_id = m.patient_id
WHERE m.t1 AND m.t2 AND m.first_t2 < m.first_t1"""
FIRST_ORDER_TIME_SQL = f"""WITH {_EVENTS}, {_MEDS}
SELECT patient_id, first_t1, first_t2 FROM meds WHERE t1 OR t2"""
PRECEDENCE_JOIN_SQL = f"""WITH {_EVENTS}, {_MEDS}
SELECT patient_id, first_t1, first_t2 FROM meds WHERE first_t2 < first_t1"""
CONTROL_PATIENTS_SQL = f"""WITH {_EVENTS}
SELECT DISTINCT patient_id FROM lab WHERE patient_id IS NOT NULL AND contains(result_name, 'glucose')
EXCEPT SELECT patient_id FROM lab WHERE {ABNORMAL_SQL}
EXCEPT SELECT patient_id FROM dx WHERE code IN {_in(DM_RELATED_DX)} OR starts_with(code, '250.')"""

GLUCOSE_TESTED_PATIENTS_SQL = f"""WITH {_EVENTS}
SELECT patient_id, CAST(count(*) AS BIGINT) AS tests FROM lab
WHERE patient_id IS NOT NULL AND contains(result_name, 'glucose') GROUP BY patient_id"""
MEDICATION_ONLY_PATIENTS_SQL = f"""WITH {_EVENTS}
SELECT patient_id, CAST(count(*) AS BIGINT) AS orders FROM med
WHERE patient_id IS NOT NULL
  AND patient_id NOT IN (SELECT patient_id FROM dx WHERE patient_id IS NOT NULL)
  AND patient_id NOT IN (SELECT patient_id FROM lab WHERE patient_id IS NOT NULL)
GROUP BY patient_id"""
CASE_CANDIDATE_LABS_SQL = f"""WITH {_CANDIDATES}
SELECT * FROM lab WHERE patient_id IN (SELECT patient_id FROM cand)"""
LABS_WITHOUT_DIAGNOSES_SQL = f"""WITH {_EVENTS}
SELECT * FROM lab WHERE patient_id IS NOT NULL
  AND patient_id NOT IN (SELECT patient_id FROM dx WHERE patient_id IS NOT NULL)"""
COHORT_LAB_MEAN_SQL = f"""WITH {FACTS}
SELECT l.label, CAST(count(*) AS BIGINT) AS rows, avg(x.value) AS mean_value
FROM lab x JOIN labels l ON x.patient_id = l.patient_id
WHERE x.result_name = 'glucose' AND NOT isnan(x.value) GROUP BY l.label"""
COHORT_DRUG_PREVALENCE_SQL = f"""WITH {FACTS},
sizes AS (SELECT label, count(*) AS n FROM labels GROUP BY label),
pairs AS (SELECT DISTINCT patient_id, medicine FROM med WHERE patient_id IS NOT NULL AND medicine IS NOT NULL)
SELECT l.label, p.medicine, CAST(count(*) AS BIGINT) AS patients, count(*) / max(s.n) AS share
FROM pairs p JOIN labels l ON p.patient_id = l.patient_id JOIN sizes s ON s.label = l.label
GROUP BY l.label, p.medicine"""
COHORT_CODE_PREVALENCE_SQL = f"""WITH {FACTS},
sizes AS (SELECT label, count(*) AS n FROM labels GROUP BY label),
pairs AS (SELECT DISTINCT patient_id, code FROM dx WHERE patient_id IS NOT NULL AND code IS NOT NULL)
SELECT l.label, p.code, CAST(count(*) AS BIGINT) AS patients, count(*) / max(s.n) AS share
FROM pairs p JOIN labels l ON p.patient_id = l.patient_id JOIN sizes s ON s.label = l.label
GROUP BY l.label, p.code"""
CODES_PER_PATIENT_SQL = f"""WITH {_EVENTS}
SELECT patient_id, coalesce(list_sort(list(code) FILTER (WHERE code IS NOT NULL)), []) AS codes
FROM dx WHERE patient_id IS NOT NULL GROUP BY patient_id"""
MEDICINES_PER_PATIENT_SQL = f"""WITH {_EVENTS}
SELECT patient_id, coalesce(list_sort(list(DISTINCT medicine) FILTER (WHERE medicine IS NOT NULL)), []) AS medicines
FROM med WHERE patient_id IS NOT NULL GROUP BY patient_id"""

FILTER_CODE_SET_SQL = f"WITH {_EVENTS} SELECT * FROM dx WHERE code IN {_in(T2DM_DX)}"
FILTER_CODE_PREFIX_SQL = f"WITH {_EVENTS} SELECT * FROM dx WHERE starts_with(code, '250.')"
FILTER_NAME_CONTAINS_SQL = f"WITH {_EVENTS} SELECT * FROM lab WHERE contains(result_name, 'glucose')"
FILTER_ABNORMAL_LABS_SQL = f"WITH {_EVENTS} SELECT * FROM lab WHERE {ABNORMAL_SQL}"
FILTER_MISSING_VALUES_SQL = "SELECT * FROM lab_results WHERE numeric_result IS NOT NULL AND numeric_result <> ''"
# The CSV round trip may return an empty text as null.
RAW_CSV_SCAN_SQL = """SELECT nullif(member_id, '') AS member_id, nullif(date_resulted, '') AS date_resulted,
  nullif(result_name, '') AS result_name, nullif(numeric_result, '') AS numeric_result, loaded_at FROM lab_results"""
ORPHAN_DIAGNOSES_SQL = (
    "SELECT encounter_id, code_id FROM encounter_dx d "
    "WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = d.encounter_id)"
)
NORMALIZE_NAME_SQL = f"""SELECT source, raw_name, {_norm('raw_name')} AS normalized FROM (
  SELECT DISTINCT 'medication' AS source, drug_name AS raw_name FROM medication_orders WHERE drug_name IS NOT NULL
  UNION SELECT DISTINCT 'lab', result_name FROM lab_results WHERE result_name IS NOT NULL)"""
PARSE_NUMBER_SQL = f"""SELECT raw, {_number('raw')} AS value FROM (
  SELECT DISTINCT numeric_result AS raw FROM lab_results WHERE numeric_result IS NOT NULL)"""
PARSE_DATE_SQL = f"""SELECT raw, CASE WHEN regexp_matches(raw, '{_FEED}') AND {_instant('raw')} IS NOT NULL
  THEN TRY_CAST(substr(raw, 1, 10) AS DATE) END AS day FROM (
  SELECT encounter_datetime AS raw FROM encounters UNION SELECT date_resulted FROM lab_results
  UNION SELECT order_date FROM medication_orders) WHERE raw IS NOT NULL"""
EPOCH_SECONDS_SQL = f"""WITH {_EVENTS}
SELECT patient_id, ts, epoch_us(ts) / 1e6 AS epoch FROM med"""
LOAD_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT 'diagnosis' AS domain, patient_id, ts, code AS name, CAST(NULL AS DOUBLE) AS value FROM dx
UNION ALL SELECT 'medication', patient_id, ts, medicine, CAST(NULL AS DOUBLE) FROM med
UNION ALL SELECT 'lab', patient_id, ts, result_name, value FROM lab"""
LAB_QUARANTINE_SQL = f"""SELECT member_id, date_resulted, result_name, numeric_result, loaded_at,
  CASE WHEN numeric_result IS NULL THEN 'null_value'
       WHEN {_strip('numeric_result')} = '' THEN 'empty_value'
       WHEN starts_with({_strip('numeric_result')}, '<') OR starts_with({_strip('numeric_result')}, '>') THEN 'bound'
       ELSE 'not_numeric' END AS reason
FROM lab_results WHERE {_number('numeric_result')} IS NULL"""
LATE_ARRIVALS_SQL = f"""WITH t AS (
  SELECT 'lab_results' AS table_name, {_instant('date_resulted')} AS ts, loaded_at FROM lab_results
  UNION ALL SELECT 'medication_orders', {_instant('order_date')}, loaded_at FROM medication_orders),
d AS (SELECT table_name, ts, (epoch_us(loaded_at) - epoch_us(ts)) / 1e6 AS delay FROM t WHERE ts IS NOT NULL)
SELECT table_name, strftime(ts, '%Y-%m') AS event_month, CAST(count(*) AS BIGINT) AS late_rows,
       max(delay) / 86400.0 AS max_delay_days
FROM d WHERE delay > 604800 GROUP BY table_name, event_month"""
RAW_FEED_VALIDATION_SQL = f"""
SELECT 'encounters' AS table_name, 'null_member' AS problem, CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS rows FROM encounters
UNION ALL SELECT 'encounters', 'bad_time', count(*) FILTER (WHERE {_instant('encounter_datetime')} IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'exact_repeat', (SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters))
UNION ALL SELECT 'encounters', 'repeated_id', (SELECT count(*) FROM encounters) - (SELECT count(DISTINCT encounter_id) FROM encounters)
UNION ALL SELECT 'encounter_dx', 'orphan', count(*) FROM encounter_dx d WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = d.encounter_id)
UNION ALL SELECT 'encounter_dx', 'null_code', count(*) FILTER (WHERE code_id IS NULL) FROM encounter_dx
UNION ALL SELECT 'encounter_dx', 'exact_repeat', (SELECT count(*) FROM encounter_dx) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_dx))
UNION ALL SELECT 'lab_results', 'null_member', count(*) FILTER (WHERE member_id IS NULL) FROM lab_results
UNION ALL SELECT 'lab_results', 'bad_time', count(*) FILTER (WHERE {_instant('date_resulted')} IS NULL) FROM lab_results
UNION ALL SELECT 'lab_results', 'null_name', count(*) FILTER (WHERE result_name IS NULL) FROM lab_results
UNION ALL SELECT 'lab_results', 'bad_value', count(*) FILTER (WHERE {_number('numeric_result')} IS NULL) FROM lab_results
UNION ALL SELECT 'lab_results', 'exact_repeat', (SELECT count(*) FROM lab_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results))
UNION ALL SELECT 'medication_orders', 'null_member', count(*) FILTER (WHERE member_id IS NULL) FROM medication_orders
UNION ALL SELECT 'medication_orders', 'bad_time', count(*) FILTER (WHERE {_instant('order_date')} IS NULL) FROM medication_orders
UNION ALL SELECT 'medication_orders', 'null_name', count(*) FILTER (WHERE drug_name IS NULL) FROM medication_orders
UNION ALL SELECT 'medication_orders', 'exact_repeat', (SELECT count(*) FROM medication_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medication_orders))"""
ENCOUNTER_UPSERT_SQL = """SELECT encounter_id, member_id, encounter_datetime, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id
      ORDER BY loaded_at DESC, encounter_datetime DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM encounters) WHERE rn = 1"""

_DX_FEATURES = """SELECT patient_id, code AS feature, CAST(count(*) AS DOUBLE) AS value FROM dx
  WHERE patient_id IS NOT NULL AND code IS NOT NULL GROUP BY patient_id, code"""
_MED_FEATURES = """SELECT patient_id, medicine AS feature, CAST(count(*) AS DOUBLE) AS value FROM med
  WHERE patient_id IS NOT NULL AND medicine IS NOT NULL GROUP BY patient_id, medicine"""
_LAB_FEATURES = """SELECT patient_id, result_name AS feature, avg(value) AS value FROM lab
  WHERE patient_id IS NOT NULL AND result_name IS NOT NULL AND NOT isnan(value) GROUP BY patient_id, result_name"""
_FEATURES = f"""{_EVENTS}, dxf AS ({_DX_FEATURES}), medf AS ({_MED_FEATURES}), labf AS ({_LAB_FEATURES}),
ft AS (SELECT * FROM dxf UNION ALL SELECT * FROM labf UNION ALL SELECT * FROM medf)"""
DIAGNOSIS_FEATURES_SQL = f"WITH {_EVENTS} {_DX_FEATURES}"
MEDICATION_FEATURES_SQL = f"WITH {_EVENTS} {_MED_FEATURES}"
LAB_FEATURES_SQL = f"WITH {_EVENTS} {_LAB_FEATURES}"
FEATURE_TUPLES_SQL = f"WITH {_FEATURES} SELECT * FROM ft"
ALLOW_LISTS_SQL = r"""SELECT DISTINCT list_name, lower(entry) AS entry
FROM (SELECT list_name, unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS entry FROM feature_lists)"""
ALLOW_LISTED_FEATURE_TUPLES_SQL = f"""WITH {_FEATURES}, al AS ({ALLOW_LISTS_SQL})
SELECT * FROM dxf WHERE feature IN (SELECT entry FROM al WHERE list_name = 'diagnosis')
UNION ALL SELECT * FROM labf WHERE feature IN (SELECT entry FROM al WHERE list_name = 'lab')
UNION ALL SELECT * FROM medf WHERE feature IN (SELECT entry FROM al WHERE list_name = 'medication')"""
FEATURE_VOCABULARY_SQL = f"""WITH {_FEATURES}
SELECT feature, CAST(count(*) OVER () AS BIGINT) AS n_features, patients FROM (
  SELECT feature, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients FROM ft GROUP BY feature)"""
_INDEX = "idx AS (SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT feature FROM ft))"
FEATURE_INDEX_SQL = f"WITH {_FEATURES}, {_INDEX} SELECT * FROM idx"
INDEXED_FEATURE_TUPLES_SQL = f"""WITH {_FEATURES}, {_INDEX}
SELECT ft.patient_id, ft.feature, idx.idx, ft.value FROM ft JOIN idx ON ft.feature = idx.feature"""
_SPARSE = f"""sv AS (
  SELECT ft.patient_id, CAST((SELECT count(*) FROM idx) AS INTEGER) AS size,
         list(idx.idx ORDER BY idx.idx) AS indices, list(ft.value ORDER BY idx.idx) AS "values"
  FROM ft JOIN idx ON ft.feature = idx.feature GROUP BY ft.patient_id)"""
SPARSE_VECTORS_SQL = f"WITH {_FEATURES}, {_INDEX}, {_SPARSE} SELECT * FROM sv"
DENSE_VECTORS_SQL = f"""WITH {_FEATURES}, {_INDEX},
n AS (SELECT count(*) AS size FROM idx),
cells AS (SELECT ft.patient_id, idx.idx, ft.value FROM ft JOIN idx ON ft.feature = idx.feature),
grid AS (SELECT p.patient_id, g.i FROM (SELECT DISTINCT patient_id FROM ft) p, n, range(n.size) g(i))
SELECT grid.patient_id, list(coalesce(cells.value, 0.0) ORDER BY grid.i) AS features
FROM grid LEFT JOIN cells ON grid.patient_id = cells.patient_id AND grid.i = cells.idx GROUP BY grid.patient_id"""
LABELLED_VECTORS_SQL = f"""WITH {FACTS}, dxf2 AS ({_DX_FEATURES}), medf2 AS ({_MED_FEATURES}), labf2 AS ({_LAB_FEATURES}),
ft AS (SELECT * FROM dxf2 UNION ALL SELECT * FROM labf2 UNION ALL SELECT * FROM medf2), {_INDEX}, {_SPARSE}
SELECT sv.patient_id, l.label, sv.size, sv.indices, sv."values" FROM sv JOIN labels l ON sv.patient_id = l.patient_id"""
FEATURE_DRIFT_SQL = f"""WITH {_EVENTS}, rows AS (
  SELECT 'diagnosis' AS domain, code AS feature, patient_id, ts, CAST(NULL AS DOUBLE) AS value FROM dx
  UNION ALL SELECT 'medication', medicine, patient_id, ts, CAST(NULL AS DOUBLE) FROM med
  UNION ALL SELECT 'lab', result_name, patient_id, ts, value FROM lab WHERE NOT isnan(value))
SELECT domain, feature, CAST(year(ts) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients, avg(value) AS mean_value
FROM rows WHERE feature IS NOT NULL AND patient_id IS NOT NULL AND ts IS NOT NULL
GROUP BY domain, feature, year(ts)"""
SAMPLE_BY_ID_MODULO_SQL = f"""WITH {_FEATURES}
SELECT * FROM ft WHERE regexp_matches(substr(patient_id, 1, 9), '^[0-9]{{9}}$')
  AND CAST(substr(patient_id, 1, 9) AS BIGINT) % 17 = 0"""

_STAND_IN = f"""{FACTS},
si AS (SELECT CAST(CAST(substr(patient_id, 1, 9) AS BIGINT) % 3 AS INTEGER) AS cluster, label FROM labels
       WHERE regexp_matches(substr(patient_id, 1, 9), '^[0-9]{{9}}$')),
cells AS (SELECT cluster, label, CAST(count(*) AS BIGINT) AS weight FROM si GROUP BY cluster, label),
maj AS (SELECT cluster, CAST(sum(weight) AS BIGINT) AS size, CAST(max(weight) AS BIGINT) AS majority FROM cells GROUP BY cluster)"""
CONTINGENCY_COUNTS_SQL = f"WITH {_STAND_IN} SELECT * FROM cells"
CLUSTER_MAJORITY_SQL = f"WITH {_STAND_IN} SELECT * FROM maj"
PURITY_SQL = f"""WITH {_STAND_IN}
SELECT CASE WHEN sum(size) > 0 THEN sum(majority) / sum(size) END AS purity,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS n FROM maj"""

_CRITERIA = ", ".join(
    "('{}', '{}', '{}')".format(name, kind, entry)
    for name, kind, entries in (
        ("T1DM_DX", "dx", T1DM_DX), ("T2DM_DX", "dx", T2DM_DX), ("DM_RELATED_DX", "dx", [*DM_RELATED_DX, "250.*"]),
        ("T1DM_MED", "med", T1DM_MED), ("T2DM_MED", "med", T2DM_MED), ("ABNORMAL_LAB", "lab", [n for n, _, _ in ABNORMAL_LABS]),
    )
    for entry in sorted(set(entries))
)
CRITERIA_MATCHES_SQL = f"""WITH {_EVENTS}, criteria AS (SELECT * FROM (VALUES {_CRITERIA}) t(set_name, kind, entry)),
named AS (
  SELECT 'dx' AS kind, code AS name, patient_id FROM dx
  UNION ALL SELECT 'med', medicine, patient_id FROM med
  UNION ALL SELECT 'lab', result_name, patient_id FROM lab WHERE {ABNORMAL_SQL})
SELECT set_name, entry, count(name) AS events, count(DISTINCT patient_id) AS patients
FROM criteria c LEFT JOIN named n ON n.kind = c.kind AND (name = entry OR (entry = '250.*' AND starts_with(name, '250.')))
GROUP BY set_name, entry"""

_REGISTRY = f"""{FACTS},
spans AS (
  SELECT patient_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events
  FROM (SELECT patient_id, ts FROM dx UNION ALL SELECT patient_id, ts FROM med UNION ALL SELECT patient_id, ts FROM lab)
  GROUP BY patient_id),
diagnosed AS (SELECT patient_id, min(ts) AS ts FROM dx WHERE code IN {_in(T2DM_DX)} GROUP BY patient_id),
tested AS (SELECT patient_id, min(ts) AS ts FROM lab WHERE contains(result_name, 'glucose') GROUP BY patient_id),
registry AS (
  SELECT l.patient_id, label,
         CASE WHEN label = 2 THEN 'control' WHEN label = 3 THEN 'other' WHEN case_path = 1 THEN 'no_t1_med'
              WHEN case_path = 2 THEN 't1_med_only' ELSE 't2_med_first' END AS reason,
         CASE label WHEN 1 THEN d.ts WHEN 2 THEN t.ts END AS index_ts, first_ts, last_ts, events
  FROM labels l JOIN spans s ON s.patient_id = l.patient_id
       LEFT JOIN diagnosed d ON d.patient_id = l.patient_id LEFT JOIN tested t ON t.patient_id = l.patient_id)"""
COHORT_REGISTRY_SQL = f"WITH {_REGISTRY} SELECT * FROM registry"

_PAIRS = f"""{_REGISTRY},
ranked AS (
  SELECT *, year(first_ts) AS y, len(bin(events)) AS c,
         row_number() OVER (PARTITION BY label, year(first_ts), len(bin(events)) ORDER BY encode(patient_id)) AS i
  FROM registry WHERE (label = 1 AND index_ts IS NOT NULL) OR (label = 2 AND first_ts IS NOT NULL)),
pairs AS (
  SELECT a.patient_id AS case_id, b.patient_id AS control_id, a.index_ts
  FROM ranked a LEFT JOIN ranked b ON b.label = 2 AND b.y = a.y AND b.c = a.c AND b.i = a.i WHERE a.label = 1)"""
MATCHED_CONTROLS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

_BASELINE = f"""{_PAIRS},
subjects AS (
  SELECT case_id AS pair, case_id AS patient_id, 1 AS label, index_ts FROM pairs WHERE control_id IS NOT NULL
  UNION ALL SELECT case_id, control_id, 2, index_ts FROM pairs WHERE control_id IS NOT NULL),
happened AS (
  SELECT 'diagnosis' AS domain, patient_id, ts, code AS feature, 1.0::DOUBLE AS value FROM dx
  UNION ALL SELECT 'medication', patient_id, ts, medicine, 1.0 FROM med
  UNION ALL SELECT 'lab', patient_id, ts, result_name, value FROM lab WHERE NOT isnan(value)),
baseline AS (
  SELECT pair, s.patient_id, CAST(label AS INTEGER) AS label, domain, feature,
         CASE WHEN domain = 'lab' THEN avg(value) ELSE sum(value) END AS value
  FROM happened h JOIN subjects s ON s.patient_id = h.patient_id AND h.ts < s.index_ts
  WHERE feature IS NOT NULL GROUP BY pair, s.patient_id, label, domain, feature)"""
BASELINE_FEATURES_SQL = f"WITH {_BASELINE} SELECT patient_id, label, domain, feature, value FROM baseline"
EARLY_SIGNS_SQL = f"""WITH {_BASELINE},
sides AS (
  SELECT coalesce(a.domain, b.domain) AS domain, coalesce(a.feature, b.feature) AS feature,
         a.pair IS NOT NULL AS has_case, b.pair IS NOT NULL AS has_control
  FROM (SELECT * FROM baseline WHERE label = 1) a FULL JOIN (SELECT * FROM baseline WHERE label = 2) b
       ON a.pair = b.pair AND a.domain = b.domain AND a.feature = b.feature),
counts AS (
  SELECT domain, feature, count(*) FILTER (has_case AND has_control) AS in_both,
         count(*) FILTER (NOT has_control) AS case_only, count(*) FILTER (NOT has_case) AS control_only
  FROM sides GROUP BY domain, feature)
SELECT *, case_only / nullif(control_only, 0)::DOUBLE AS odds_ratio,
       (case_only - control_only) ** 2 / nullif(case_only + control_only, 0)::DOUBLE AS chi2
FROM counts"""

COHORT_GROWTH_SQL = f"""WITH {_EVENTS},
happened AS (
  SELECT patient_id, ts, code IN {_in(T1DM_DX)} AS t1_dx, code IN {_in(T2DM_DX)} AS t2_dx, false AS t1_med, false AS t2_med,
         false AS glucose, false AS abnormal, code IN {_in(DM_RELATED_DX)} OR starts_with(code, '250.') AS dm_dx FROM dx
  UNION ALL SELECT patient_id, ts, false, false, medicine IN {_in(T1DM_MED)}, medicine IN {_in(T2DM_MED)}, false, false, false FROM med
  UNION ALL SELECT patient_id, ts, false, false, false, false, contains(result_name, 'glucose'), {ABNORMAL_SQL}, false FROM lab),
dated AS (SELECT * FROM happened WHERE patient_id IS NOT NULL AND ts IS NOT NULL),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT date_trunc('month', ts)::DATE AS month FROM dated)),
known AS (
  SELECT i, patient_id, coalesce(bool_or(t1_dx), false) AS t1_dx, coalesce(bool_or(t2_dx), false) AS t2_dx,
         coalesce(bool_or(t1_med), false) AS t1_med, coalesce(bool_or(t2_med), false) AS t2_med,
         coalesce(bool_or(glucose), false) AS glucose, coalesce(bool_or(abnormal), false) AS abnormal, coalesce(bool_or(dm_dx), false) AS dm_dx,
         min(ts) FILTER (t1_med) AS first_t1, min(ts) FILTER (t2_med) AS first_t2
  FROM months JOIN dated ON ts < month + INTERVAL 1 MONTH GROUP BY i, patient_id),
labelled AS (
  SELECT i, patient_id, CASE WHEN t2_dx AND NOT t1_dx AND (NOT t1_med OR NOT t2_med OR coalesce(first_t2 < first_t1, false)) THEN 1
                             WHEN glucose AND NOT abnormal AND NOT dm_dx THEN 2 ELSE 3 END AS label FROM known),
k AS (SELECT * FROM (VALUES (1), (2), (3)) t(label))
SELECT month, CAST(k.label AS INTEGER) AS label,
       (SELECT count(*) FROM labelled l WHERE l.i = m.i AND l.label = k.label) AS patients,
       (SELECT count(*) FROM labelled l LEFT JOIN labelled p ON p.i = l.i - 1 AND p.patient_id = l.patient_id
        WHERE l.i = m.i AND l.label = k.label AND p.label IS DISTINCT FROM l.label) AS joined,
       (SELECT count(*) FROM labelled p JOIN labelled l ON p.i = l.i - 1 AND p.patient_id = l.patient_id
        WHERE l.i = m.i AND p.label = k.label AND l.label != p.label) AS gone
FROM months m, k"""


_STARTS = f"""{FACTS},
starts AS (
  SELECT m.patient_id, medicine, min(ts) AS start FROM med m JOIN labels l ON l.patient_id = m.patient_id AND label = 1
  WHERE medicine IN {_in(T2DM_MED)} AND ts IS NOT NULL GROUP BY m.patient_id, medicine)"""
TREATMENT_PATHWAYS_SQL = f"""WITH {_STARTS},
steps AS (SELECT patient_id, start, string_agg(medicine, ' + ' ORDER BY encode(medicine)) AS step FROM starts GROUP BY patient_id, start),
routes AS (SELECT patient_id, string_agg(step, ' > ' ORDER BY start) AS path FROM steps GROUP BY patient_id)
SELECT coalesce(path, 'none') AS path, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
FROM labels l LEFT JOIN routes p ON p.patient_id = l.patient_id WHERE label = 1 GROUP BY 1"""
TREATMENT_RESPONSE_SQL = f"""WITH {_STARTS},
tests AS (SELECT * FROM lab WHERE result_name IN ('hba1c', 'hemoglobin a1c') AND ts IS NOT NULL AND NOT isnan(value)),
course AS (
  SELECT medicine,
         (SELECT value FROM tests t WHERE t.patient_id = s.patient_id AND ts BETWEEN start - INTERVAL 180 DAY AND start ORDER BY ts DESC, value LIMIT 1) AS before,
         (SELECT value FROM tests t WHERE t.patient_id = s.patient_id AND ts BETWEEN start + INTERVAL 90 DAY AND start + INTERVAL 365 DAY ORDER BY ts, value LIMIT 1) AS after
  FROM starts s)
SELECT medicine, count(*) AS starters, count(before + after) AS measured, avg(before) FILTER (after IS NOT NULL) AS mean_before,
       avg(after) FILTER (before IS NOT NULL) AS mean_after, count(*) FILTER (after < before) AS improved
FROM course GROUP BY medicine"""
TIME_TO_DIAGNOSIS_SQL = f"""WITH {_REGISTRY},
started AS (SELECT patient_id, min(ts) AS start FROM lab WHERE {ABNORMAL_SQL} GROUP BY patient_id),
followed AS (
  SELECT CAST(floor((epoch_us(coalesce(d.ts, last_ts)) - epoch_us(start)) / (30 * 86400 * 1000000.0)) AS INTEGER) AS month, d.ts IS NOT NULL AS diagnosed
  FROM started s JOIN spans p ON p.patient_id = s.patient_id LEFT JOIN diagnosed d ON d.patient_id = s.patient_id
  WHERE start IS NOT NULL AND (d.patient_id IS NULL OR d.ts > start)),
months AS (SELECT CAST(unnest(range(max(month) + 1)) AS INTEGER) AS month FROM followed),
counts AS (
  SELECT m.month, count(*) FILTER (f.month >= m.month) AS at_risk, count(*) FILTER (f.month = m.month AND diagnosed) AS diagnosed,
         count(*) FILTER (f.month = m.month AND NOT diagnosed) AS ended
  FROM months m, followed f GROUP BY m.month)
SELECT *, product(1 - diagnosed / at_risk) OVER (ORDER BY month) AS undiagnosed_share FROM counts"""
NEW_CONDITIONS_SQL = f"""WITH {_PAIRS},
members AS (
  SELECT case_id AS patient_id, true AS is_case, index_ts FROM pairs WHERE control_id IS NOT NULL
  UNION ALL SELECT control_id, false, index_ts FROM pairs WHERE control_id IS NOT NULL),
followed AS (SELECT m.*, last_ts FROM members m JOIN spans s ON s.patient_id = m.patient_id WHERE last_ts > m.index_ts),
onsets AS (SELECT patient_id, code, min(ts) AS onset FROM dx WHERE code IS NOT NULL AND ts IS NOT NULL GROUP BY patient_id, code),
seen AS (
  SELECT c.code, is_case, onset IS NOT NULL AS new, (epoch_us(coalesce(onset, last_ts)) - epoch_us(index_ts)) / (365.25 * 86400 * 1000000) AS years
  FROM (SELECT DISTINCT code FROM onsets) c CROSS JOIN followed f
       LEFT JOIN onsets o ON o.patient_id = f.patient_id AND o.code = c.code
  WHERE onset IS NULL OR onset > index_ts),
counts AS (
  SELECT code, count(*) FILTER (new AND is_case) AS case_new, count(*) FILTER (new AND NOT is_case) AS control_new,
         coalesce(sum(years) FILTER (is_case), 0)::DOUBLE AS case_years, coalesce(sum(years) FILTER (NOT is_case), 0)::DOUBLE AS control_years
  FROM seen GROUP BY code)
SELECT *, (case_new / nullif(case_years, 0)) / nullif(control_new / nullif(control_years, 0), 0) AS rate_ratio
FROM counts WHERE case_new + control_new > 0"""
CRITERIA_NEAR_MISSES_SQL = rf"""WITH {_EVENTS}, criteria AS (SELECT * FROM (VALUES {_CRITERIA}) t(set_name, kind, entry) WHERE entry != '250.*'),
names AS (
  SELECT domain, name, count(*) AS events, count(DISTINCT patient_id) AS patients FROM (
    SELECT 'dx' AS domain, code AS name, patient_id FROM dx
    UNION ALL SELECT 'med', medicine, patient_id FROM med UNION ALL SELECT 'lab', result_name, patient_id FROM lab)
  WHERE name IS NOT NULL GROUP BY domain, name),
compared AS (
  SELECT set_name, entry, name, CASE
           WHEN lower(regexp_replace(name, '[^\p{{L}}\p{{N}}]', '', 'g')) = lower(regexp_replace(entry, '[^\p{{L}}\p{{N}}]', '', 'g')) THEN 'format'
           WHEN domain = 'dx' THEN NULL
           WHEN regexp_matches(name, '(^|[^\p{{L}}\p{{N}}])' || regexp_escape(trim(entry)) || '($|[^\p{{L}}\p{{N}}])') THEN 'part'
           WHEN levenshtein(name, trim(entry)) <= 2 THEN 'typo' END AS closeness, events, patients
  FROM names n JOIN criteria c ON c.kind = n.domain
  WHERE NOT EXISTS (SELECT 1 FROM criteria e WHERE e.set_name = c.set_name AND e.entry = n.name))
SELECT set_name, entry, name, closeness AS kind, events, patients FROM compared WHERE closeness IS NOT NULL"""
UNDIAGNOSED_PATIENTS_SQL = f"""WITH {_EVENTS}
SELECT patient_id, count(DISTINCT CAST(ts AS DATE)) AS days, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day
FROM lab WHERE {ABNORMAL_SQL} AND ts IS NOT NULL AND patient_id IS NOT NULL
     AND patient_id NOT IN (SELECT patient_id FROM dx WHERE starts_with(code, '250.') AND patient_id IS NOT NULL)
GROUP BY patient_id HAVING count(DISTINCT CAST(ts AS DATE)) >= 2"""

REFERENCE_SQL: dict[str, str] = {
    "diagnosis_events": DIAGNOSIS_EVENTS_SQL,
    "medication_events": MEDICATION_EVENTS_SQL,
    "lab_events": LAB_EVENTS_SQL,
    "stream_diagnosis_events": DIAGNOSIS_EVENTS_SQL,
    "stream_medication_events": MEDICATION_EVENTS_SQL,
    "stream_lab_events": LAB_EVENTS_SQL,
    "load_events": LOAD_EVENTS_SQL,
    "filter_missing_values": FILTER_MISSING_VALUES_SQL,
    "raw_csv_scan": RAW_CSV_SCAN_SQL,
    "orphan_diagnoses": ORPHAN_DIAGNOSES_SQL,
    "lab_quarantine": LAB_QUARANTINE_SQL,
    "raw_feed_validation": RAW_FEED_VALIDATION_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "normalize_name": NORMALIZE_NAME_SQL,
    "parse_number": PARSE_NUMBER_SQL,
    "parse_date": PARSE_DATE_SQL,
    "epoch_seconds": EPOCH_SECONDS_SQL,
    "encounter_upsert": ENCOUNTER_UPSERT_SQL,
    "patient_universe": PATIENT_UNIVERSE_SQL,
    "patient_flags": PATIENT_FLAGS_SQL,
    "first_order_time": FIRST_ORDER_TIME_SQL,
    "precedence_join": PRECEDENCE_JOIN_SQL,
    "case_candidates": CASE_CANDIDATES_SQL,
    "case_no_t1_med": CASE_NO_T1_MED_SQL,
    "case_t1_med_only": CASE_T1_MED_ONLY_SQL,
    "case_t2_med_first": CASE_T2_MED_FIRST_SQL,
    "control_patients": CONTROL_PATIENTS_SQL,
    "other_patients": OTHER_PATIENTS_SQL,
    "phenotype_labels": PHENOTYPE_LABELS_SQL,
    "incremental_phenotype_refresh": PHENOTYPE_LABELS_SQL,
    "export_labels_tsv": PHENOTYPE_LABELS_SQL,
    "read_labels_tsv": PHENOTYPE_LABELS_SQL,
    "phenotype_labels_file_criteria": PHENOTYPE_LABELS_FILE_CRITERIA_SQL,
    "cohort_members": COHORT_MEMBERS_SQL,
    "cohort_sizes": COHORT_SIZES_SQL,
    "case_path_counts": CASE_PATH_COUNTS_SQL,
    "glucose_tested_patients": GLUCOSE_TESTED_PATIENTS_SQL,
    "medication_only_patients": MEDICATION_ONLY_PATIENTS_SQL,
    "case_candidate_labs": CASE_CANDIDATE_LABS_SQL,
    "labs_without_diagnoses": LABS_WITHOUT_DIAGNOSES_SQL,
    "cohort_lab_mean": COHORT_LAB_MEAN_SQL,
    "cohort_drug_prevalence": COHORT_DRUG_PREVALENCE_SQL,
    "cohort_code_prevalence": COHORT_CODE_PREVALENCE_SQL,
    "codes_per_patient": CODES_PER_PATIENT_SQL,
    "medicines_per_patient": MEDICINES_PER_PATIENT_SQL,
    "filter_code_set": FILTER_CODE_SET_SQL,
    "filter_code_prefix": FILTER_CODE_PREFIX_SQL,
    "filter_name_contains": FILTER_NAME_CONTAINS_SQL,
    "filter_abnormal_labs": FILTER_ABNORMAL_LABS_SQL,
    "diagnosis_features": DIAGNOSIS_FEATURES_SQL,
    "medication_features": MEDICATION_FEATURES_SQL,
    "lab_features": LAB_FEATURES_SQL,
    "feature_tuples": FEATURE_TUPLES_SQL,
    "incremental_feature_refresh": FEATURE_TUPLES_SQL,
    "export_feature_tuples_tsv": FEATURE_TUPLES_SQL,
    "read_feature_tuples_tsv": FEATURE_TUPLES_SQL,
    "allow_lists": ALLOW_LISTS_SQL,
    "allow_listed_feature_tuples": ALLOW_LISTED_FEATURE_TUPLES_SQL,
    "feature_vocabulary": FEATURE_VOCABULARY_SQL,
    "feature_index": FEATURE_INDEX_SQL,
    "indexed_feature_tuples": INDEXED_FEATURE_TUPLES_SQL,
    "sparse_vectors": SPARSE_VECTORS_SQL,
    "dense_vectors": DENSE_VECTORS_SQL,
    "labelled_vectors": LABELLED_VECTORS_SQL,
    "sample_by_id_modulo": SAMPLE_BY_ID_MODULO_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "contingency_counts": CONTINGENCY_COUNTS_SQL,
    "cluster_majority": CLUSTER_MAJORITY_SQL,
    "purity": PURITY_SQL,
    "purity_weighted": PURITY_SQL,
    "criteria_matches": CRITERIA_MATCHES_SQL,
    "cohort_registry": COHORT_REGISTRY_SQL,
    "matched_controls": MATCHED_CONTROLS_SQL,
    "baseline_features": BASELINE_FEATURES_SQL,
    "early_signs": EARLY_SIGNS_SQL,
    "cohort_growth": COHORT_GROWTH_SQL,
    "treatment_pathways": TREATMENT_PATHWAYS_SQL,
    "treatment_response": TREATMENT_RESPONSE_SQL,
    "time_to_diagnosis": TIME_TO_DIAGNOSIS_SQL,
    "new_conditions": NEW_CONDITIONS_SQL,
    "criteria_near_misses": CRITERIA_NEAR_MISSES_SQL,
    "undiagnosed_patients": UNDIAGNOSED_PATIENTS_SQL,
}
