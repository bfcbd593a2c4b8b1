"""Lines of management: each employee's chain of department managers.

An employee's next step is the manager of its department, when that manager
exists and is not the employee. Only department managers can appear on a
chain after the first step, so the walk runs over managers alone, a set no
larger than the departments table, one step per iteration, with the chain's
visited ids in an array to detect cycles. Every other employee then needs a
single join: its chain is its first manager's chain plus one step (it cannot
be revisited, since it manages nothing).

The walk runs at most one iteration per manager; its state is cut from the
plan with a reliable checkpoint every few steps so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 8


def first_steps(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(employee_id, next_id): the employee's department manager, when valid."""
    staff = employees.select("employee_id", "department_id")
    managers = (departments.where(F.col("manager_id").isNotNull())
                           .select("department_id", "manager_id")
                           .join(staff.select(F.col("employee_id").alias("manager_id")),
                                 "manager_id", "left_semi"))
    j = staff.join(managers, "department_id", "left")
    nxt = F.when(F.col("manager_id") != F.col("employee_id"), F.col("manager_id"))
    return j.select("employee_id", nxt.alias("next_id"))


def manager_chains(steps: DataFrame) -> DataFrame:
    """Chain of every department manager: (employee_id, depth, top_manager_id, cycle)."""
    manager_ids = steps.select(F.col("next_id").alias("employee_id")).where(
        F.col("employee_id").isNotNull()).distinct()
    edges = steps.join(manager_ids, "employee_id", "left_semi").select(
        F.col("employee_id").alias("cur"), "next_id")
    state = manager_ids.select("employee_id", F.col("employee_id").alias("cur"),
                               F.lit(0).alias("depth"),
                               F.array(F.col("employee_id")).alias("path"))
    finished = None
    i = 0
    while True:
        moved = state.join(edges, "cur", "left")
        stop_none = F.col("next_id").isNull()
        stop_cycle = F.array_contains("path", F.col("next_id"))
        done = moved.where(stop_none | stop_cycle).select(
            "employee_id", "depth",
            F.when(F.col("depth") > 0, F.col("cur")).alias("top_manager_id"),
            F.coalesce(stop_cycle, F.lit(False)).alias("cycle"))
        finished = done if finished is None else finished.unionByName(done)
        state = moved.where(~stop_none & ~stop_cycle).select(
            "employee_id", F.col("next_id").alias("cur"), (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("next_id")).alias("path"))
        i += 1
        if i % CHECKPOINT_EVERY == 0:
            state, finished = state.checkpoint(), finished.checkpoint()
        if state.isEmpty():
            return finished


def reporting_chain(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per employee: depth of its management chain, top manager, and a cycle flag."""
    steps = first_steps(employees, departments)
    chains = manager_chains(steps)
    is_manager = chains.select("employee_id", F.lit(True).alias("_mgr"))
    others = steps.join(is_manager, "employee_id", "left_anti")
    via = chains.select(F.col("employee_id").alias("next_id"),
                        F.col("depth").alias("_d"), F.col("top_manager_id").alias("_top"),
                        F.col("cycle").alias("_cycle"))
    derived = others.join(via, "next_id", "left").select(
        "employee_id",
        F.when(F.col("next_id").isNull(), F.lit(0)).otherwise(F.col("_d") + 1).alias("depth"),
        F.when(F.col("next_id").isNull(), F.lit(None).cast("long"))
         .when(F.col("_d") > 0, F.col("_top")).otherwise(F.col("next_id"))
         .alias("top_manager_id"),
        F.coalesce(F.col("_cycle"), F.lit(False)).alias("cycle"))
    return (chains.unionByName(derived)
                  .select("employee_id", F.col("depth").cast("int"), "top_manager_id",
                          "cycle"))


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement of the chains: a recursive walk from every employee.

REPORTING_CHAIN_SQL = """
WITH RECURSIVE steps AS (
  SELECT e.employee_id,
         CASE WHEN d.manager_id <> e.employee_id
                   AND d.manager_id IN (SELECT employee_id FROM employees)
              THEN d.manager_id END AS next_id
  FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id),
walk AS (
  SELECT employee_id AS start_id, employee_id AS cur, 0 AS depth, [employee_id] AS path
  FROM employees
  UNION ALL
  SELECT w.start_id, s.next_id, w.depth + 1, list_append(w.path, s.next_id)
  FROM walk w JOIN steps s ON s.employee_id = w.cur
  WHERE s.next_id IS NOT NULL AND NOT list_contains(w.path, s.next_id)),
ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) = 1)
SELECT x.start_id AS employee_id, CAST(x.depth AS INTEGER) AS depth,
       CASE WHEN x.depth > 0 THEN x.cur END AS top_manager_id,
       coalesce(s.next_id IS NOT NULL AND list_contains(x.path, s.next_id), false) AS cycle
FROM ends x LEFT JOIN steps s ON s.employee_id = x.cur"""
