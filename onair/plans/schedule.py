"""The weekly schedule against the calendar: what shows cost each day, and where they fell silent."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import read_hms, read_play_time
from onair.operators.dedupe import latest_delivery
from onair.plans.updates import salary_history

DAY_SECONDS = 86400


def calendar(spark, first: _dt.date, last: _dt.date) -> DataFrame:
    """``date`` and ``week_day`` (1 Sunday to 7 Saturday) of each day from ``first`` to ``last``."""
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    return days.withColumn("week_day", F.dayofweek("date"))


def salary_on(dates: DataFrame, updates: DataFrame, employees: DataFrame) -> DataFrame:
    """``dates`` (``employee_id``, ``date``) with the ``salary`` valid at the end of that date.

    An as-of join by one ordered pass: changes are first reduced to the last of
    a day, so an employee has at most one change and one question a day however
    many updates were issued.  Unknown employees drop out.  A salary not above 0
    counts as NULL.
    """
    changes = (salary_history(updates, employees)
               .groupBy("employee_id", F.to_date("valid_from").alias("date"))
               .agg(F.max_by(F.struct("new_salary"), F.struct("valid_from", "update_id"))["new_salary"].alias("salary"))
               .select("employee_id", "date", F.struct("salary").alias("change"), F.lit(False).alias("asked")))
    asked = dates.select("employee_id", "date", F.lit(None).cast(changes.schema["change"].dataType).alias("change"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("employee_id").orderBy("date", "asked")
    valid = (changes.unionByName(asked).withColumn("change", F.last("change", ignorenulls=True).over(so_far)).where("asked")
                    .join(employees.select("employee_id", "monthly_salary"), "employee_id"))
    salary = F.when(F.col("change").isNull(), F.col("monthly_salary")).otherwise(F.col("change.salary"))
    return valid.select("employee_id", "date", F.when(salary > 0, salary).alias("salary"))


def show_staff_cost(show_presenter: DataFrame, employees: DataFrame, updates: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per show and day, its presenters, those without a salary, and what the others cost.

    A day costs a presenter's monthly salary divided by the days of the month,
    split equally among the shows worked on that day.  ``employees`` holds the
    salaries before all updates, typed.
    """
    works = show_presenter.select(F.col("presenter_id").alias("employee_id"), "show_id", "week_day").distinct().where("week_day between 1 and 7")
    days = calendar(works.sparkSession, first, last)
    loads = works.groupBy("employee_id", "week_day").agg(F.count(F.lit(1)).alias("shows")).join(F.broadcast(days), "week_day")
    paid = loads.join(salary_on(loads, updates, employees), ["employee_id", "date"])
    part = F.col("salary").cast("double") / F.dayofmonth(F.last_day("date")) / F.col("shows")
    return (paid.select("employee_id", "week_day", "date", part.alias("part")).join(works, ["employee_id", "week_day"])
                .groupBy("show_id", F.col("date").alias("cost_date"))
                .agg(F.count(F.lit(1)).alias("presenters"), F.count_if(F.col("part").isNull()).alias("unpriced"),
                     F.coalesce(F.sum("part"), F.lit(0.0)).alias("cost")))


def broadcasts(shows: DataFrame, show_presenter: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``show_id``, ``date`` and the hours ``opens`` to ``closes``, in seconds, of each scheduled broadcast."""
    hours = shows.select("show_id", read_hms("start_hour", time_of_day=True).alias("opens"), read_hms("end_hour", time_of_day=True).alias("closes"))
    held = show_presenter.select("show_id", "week_day").distinct()
    days = F.broadcast(calendar(shows.sparkSession, first, last))
    midnight = F.unix_date("date").cast("long") * DAY_SECONDS
    return (hours.where("opens < closes").join(held, "show_id").join(days, "week_day")
                 .select("show_id", "date", (midnight + F.col("opens")).alias("opens"), (midnight + F.col("closes")).alias("closes")))


def dead_air(plays: DataFrame, shows: DataFrame, show_presenter: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Every stretch of a broadcast in which none of the show's plays was on air.

    Plays are cut at midnight, and those of a show that begin in the same second
    become the longest of them.  So a day of a show has at most 86,400 of them,
    however large the log, and one ordered pass carries the latest end along:
    it was silent wherever a play begins after all before it have ended.
    """
    start, end = F.unix_seconds(read_play_time("start_time")), F.unix_seconds(read_play_time("end_time"))
    aired = (latest_delivery(plays).select("show_id", start.alias("start"), end.alias("end")).where("show_id is not null and start < end")
             .withColumns({"first": F.greatest(F.date_from_unix_date(F.floor(F.col("start") / DAY_SECONDS).cast("int")), F.lit(first)),
                           "last": F.least(F.date_from_unix_date(F.floor((F.col("end") - 1) / DAY_SECONDS).cast("int")), F.lit(last))})
             .where("first <= last").withColumn("date", F.explode(F.sequence("first", "last"))))
    midnight = F.unix_date("date").cast("long") * DAY_SECONDS
    spans = aired.groupBy("show_id", "date", F.greatest("start", midnight).alias("start")).agg(F.max("end").alias("end"))

    held = broadcasts(shows, show_presenter, first, last)
    within = spans.join(held, ["show_id", "date"]).where("start < closes and end > opens")
    close = held.select("*", F.col("closes").alias("start"), F.col("closes").alias("end"))  # closes the last stretch
    before = Window.partitionBy("show_id", "date").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    silent = within.unionByName(close).withColumn("silent_from", F.coalesce(F.max("end").over(before), F.col("opens")))
    return (silent.where("silent_from < start")
                  .select("show_id", F.timestamp_seconds("silent_from").alias("silent_from"), F.timestamp_seconds("start").alias("silent_until"),
                          (F.col("start") - F.col("silent_from")).alias("seconds")))
