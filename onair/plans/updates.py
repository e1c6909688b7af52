"""Keyed single-column updates to artists and employees.

Every update gets a status, the first that holds:
unknown_table, unknown_column, key_column, no_row, type_fit, not_null,
foreign_key, numeric_range, allowed_values, hire_date, else applied.

All checks but ``hire_date`` depend only on the update and the stored keys,
so they run as column expressions and joins over all updates at once.
``hire_date`` compares a new birth or hire date with the row's *current*
other date, which earlier applied updates may have changed; only those date
updates are replayed in issue order, one employee after the other
(``mapInArrow`` over sorted rows, which holds one batch however many updates
an employee has).
The last applied update of each row and column wins; updates add no audit rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import read_date_text, read_salary, too_long
from onair.plans.loads import GENDER_CODES, MARITAL_CODES, code_not_allowed
from onair.session import cut_lineage

# Updatable columns of each table, with their key column.
COLUMNS = {
    "artists": ["artist_name", "country", "is_band", "favorit_artist"],
    "employees": ["first_name", "last_name", "job_title", "birth_date", "marital_status", "gender",
                  "hiredate", "monthly_salary"],
}
KEYS = {"artists": "artist_id", "employees": "employee_id"}
REQUIRED = {"artist_name", "first_name"}
TEXT_LIMITS = {"artist_name": 50, "country": 50, "first_name": 50, "last_name": 50, "job_title": 50,
               "marital_status": 1, "gender": 1}
INT_PATTERN = r"^-?[0-9]+\z"


def _c(name: str) -> Column:
    return F.col(name)


def typed_value(column: str, text: Column) -> Column:
    """The new value read as the column's stored type (NULL when unreadable)."""
    if column == "favorit_artist":
        return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))
    if column == "is_band":
        return F.when(text.isin("0", "1"), text.cast("int"))
    if column in ("birth_date", "hiredate"):
        return read_date_text(text)
    if column == "monthly_salary":
        return read_salary(text)
    return text


def _unfit(column: str, text: Column) -> Column:
    if column in TEXT_LIMITS:
        return too_long(text, TEXT_LIMITS[column])
    return typed_value(column, text).isNull()


def _per_column(target: Column, make) -> Column:
    """``make(column)`` for the update's own column (a CASE over the known columns)."""
    out = None
    for cols in COLUMNS.values():
        for col in cols:
            out = (F.when(target == col, make(col)) if out is None
                   else out.when(target == col, make(col)))
    return out


def update_statuses(updates: DataFrame, artists: DataFrame, employees: DataFrame) -> DataFrame:
    """``update_id``, ``status`` plus the normalised update fields used to apply it."""
    u = updates.select("update_id", "table_name", "key_value", "new_value", "issued_at",
                       F.lower("column_name").alias("target"))
    keys = (artists.select(F.lit("artists").alias("table_name"), _c("artist_id").alias("key_value"))
            .unionByName(employees.select(F.lit("employees").alias("table_name"),
                                          _c("employee_id").alias("key_value")))
            .distinct().withColumn("_exists", F.lit(True)))
    artist_ids = artists.select(_c("artist_id").alias("_fav")).distinct().withColumn("_fav_ok", F.lit(True))
    v = _c("new_value")
    fav = F.when(_c("target") == "favorit_artist", typed_value("favorit_artist", v))
    u = (u.join(keys, ["table_name", "key_value"], "left")
          .withColumn("_fav", fav)
          .join(artist_ids, "_fav", "left"))
    is_art, is_emp = _c("table_name") == "artists", _c("table_name") == "employees"
    known = ((is_art & _c("target").isin(*COLUMNS["artists"], KEYS["artists"]))
             | (is_emp & _c("target").isin(*COLUMNS["employees"], KEYS["employees"])))
    is_key = (is_art & (_c("target") == KEYS["artists"])) | (is_emp & (_c("target") == KEYS["employees"]))
    unfit = v.isNotNull() & _per_column(_c("target"), lambda col: _unfit(col, v))
    salary = read_salary(v)
    status = (F.when(~(is_art | is_emp), "unknown_table")
               .when(~known, "unknown_column")
               .when(is_key, "key_column")
               .when(_c("_exists").isNull(), "no_row")
               .when(F.coalesce(unfit, F.lit(False)), "type_fit")
               .when(v.isNull() & _c("target").isin(*REQUIRED), "not_null")
               .when((_c("target") == "favorit_artist") & v.isNotNull() & _c("_fav_ok").isNull(), "foreign_key")
               .when((_c("target") == "monthly_salary") & (salary <= 0), "numeric_range")
               .when((_c("target") == "marital_status") & code_not_allowed("new_value", MARITAL_CODES),
                     "allowed_values")
               .when((_c("target") == "gender") & code_not_allowed("new_value", GENDER_CODES), "allowed_values")
               .otherwise("applied"))
    staged = u.select("update_id", "table_name", "key_value", "target", "new_value", "issued_at",
                      status.alias("status"))
    return _replay_date_updates(staged, employees)


def _replay_dates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay date updates, sorted by employee and issue order, against the dates that earlier ones left."""
    employee = birth = hire = None
    for batch in batches:
        statuses = []
        columns = (batch.column(c).to_pylist() for c in ("key_value", "birth_date", "hiredate", "target", "value"))
        for key, stored_birth, stored_hire, target, value in zip(*columns):
            if key != employee:
                employee, birth, hire = key, stored_birth, stored_hire
            new_birth, new_hire = (value, hire) if target == "birth_date" else (birth, value)
            refused = new_birth is not None and new_hire is not None and new_birth >= new_hire
            if not refused:
                birth, hire = new_birth, new_hire
            statuses.append("hire_date" if refused else "applied")
        yield pa.record_batch([batch.column("update_id"), pa.array(statuses, pa.string())], names=["update_id", "status"])


def _replay_date_updates(staged: DataFrame, employees: DataFrame) -> DataFrame:
    dates = (_c("table_name") == "employees") & _c("target").isin("birth_date", "hiredate") & (
        _c("status") == "applied")
    candidates = staged.where(dates)
    current = employees.groupBy(_c("employee_id").alias("key_value")).agg(
        F.first("birth_date").alias("birth_date"), F.first("hiredate").alias("hiredate"))
    replayed = (candidates.join(current, "key_value", "left")
                .select("update_id", "key_value", "target", "issued_at", "birth_date", "hiredate",
                        read_date_text("new_value").alias("value"))
                .repartition("key_value").sortWithinPartitions("key_value", "issued_at", "update_id")
                .mapInArrow(_replay_dates, "update_id bigint, status string"))
    rest = staged.where(~dates | dates.isNull())
    redone = candidates.drop("status").join(replayed, "update_id")
    return rest.unionByName(redone)


def _apply(table: str, rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """``rows`` of ``table`` with the last applied update of each column written in."""
    key = KEYS[table]
    applied = statuses.where((_c("table_name") == table) & (_c("status") == "applied"))
    order = F.struct("issued_at", "update_id")
    aggs = []
    for col in COLUMNS[table]:
        mine = _c("target") == col
        aggs.append(F.max(mine.cast("int")).alias(f"_set_{col}"))
        aggs.append(F.max_by("new_value", F.when(mine, order)).alias(f"_val_{col}"))
    last = applied.groupBy(_c("key_value").alias(key)).agg(*aggs)
    joined = rows.join(last, key, "left")
    out = []
    for f in rows.schema:
        if f.name in COLUMNS[table]:
            new = typed_value(f.name, _c(f"_val_{f.name}")).cast(f.dataType)
            out.append(F.when(_c(f"_set_{f.name}") == 1, new).otherwise(_c(f.name)).alias(f.name))
        else:
            out.append(_c(f.name))
    return joined.select(*out)


def apply_updates(updates: DataFrame, artists: DataFrame, employees: DataFrame):
    """Return ``(statuses, updated_artists, updated_employees)``.

    ``employees.monthly_salary`` must already be read as decimal(10,2).
    """
    statuses = cut_lineage(update_statuses(updates, artists, employees))
    return (statuses.select("update_id", "status"), _apply("artists", artists, statuses),
            _apply("employees", employees, statuses))


def salary_changes_through_view(updates: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees after the salary updates sent through the salary view (view columns only).

    Updates name table ``employees`` exactly and column ``monthly_salary`` in
    any case; one with a non-NULL value that is unreadable, not above 0 or of
    absolute value 10^8 or more is refused.  NULL sets the salary to NULL.
    """
    u = updates.where((_c("table_name") == "employees") & (F.lower("column_name") == "monthly_salary"))
    v = _c("new_value")
    salary = read_salary(v)
    ok = u.where(v.isNull() | (salary > 0))
    last = ok.groupBy(_c("key_value").alias("employee_id")).agg(
        F.max_by("new_value", F.struct("issued_at", "update_id")).alias("_val"),
        F.lit(1).alias("_set"))
    view = employees.select("employee_id", "first_name", "last_name", "monthly_salary")
    return (view.join(last, "employee_id", "left")
                .select("employee_id", "first_name", "last_name",
                        F.when(_c("_set") == 1, read_salary("_val")).otherwise(_c("monthly_salary"))
                        .alias("monthly_salary")))


def salary_history(updates: DataFrame, employees: DataFrame) -> DataFrame:
    """Every accepted salary update with the salary before and after it and the time it was valid.

    ``employees`` holds the salaries before all updates, typed.  Unreadable
    salaries and those not above 0 are refused; NULL clears the salary.
    """
    salary = read_salary("new_value")
    accepted = updates.where((_c("table_name") == "employees") & (F.lower("column_name") == "monthly_salary")
                             & (_c("new_value").isNull() | (salary > 0)))
    in_order = Window.partitionBy("employee_id").orderBy("issued_at", "update_id")
    before = F.when(F.row_number().over(in_order) == 1, _c("monthly_salary")).otherwise(F.lag("new_salary").over(in_order))
    return (accepted.select("update_id", _c("key_value").alias("employee_id"), "issued_at", salary.alias("new_salary"))
                    .join(employees.select("employee_id", "monthly_salary"), "employee_id")
                    .select("update_id", "employee_id", before.alias("old_salary"), "new_salary",
                            _c("issued_at").alias("valid_from"), F.lead("issued_at").over(in_order).alias("valid_until")))
