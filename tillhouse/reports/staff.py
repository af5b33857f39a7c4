"""Employee and reporting hierarchy reports. These support any hierarchy depth or team size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.dates import subtract_years
from tillhouse.functions.money import TOTAL_TYPE, coalesce_zero
from tillhouse.operators.joins import add_match_flag, matching, salted_join
from tillhouse.operators.links import (
    MISSING,
    CYCLE,
    ROOT,
    find_cycles,
    resolve_parent_chains,
    aggregate_subtrees,
)
from tillhouse.operators.pairs import with_partners
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently

TENURE_YEARS = 5


def is_tenured(business_date: date, years: int = TENURE_YEARS) -> Column:
    """Return whether an employee was hired more than ``years`` ago, or null if hire_date is null."""
    return col("hire_date") < subtract_years(business_date, years)


def tenured_employees(
    employees: DataFrame, business_date: date, years: int = TENURE_YEARS
) -> DataFrame:
    """Return the employees with more than ``years`` of service."""
    tenured_df = employees.filter(is_tenured(business_date, years))
    return tenured_df.select("employee_id", "name", "salary", "hire_date")


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Return each employee's level in the hierarchy, sorted by level and then id.

    A root is an employee with no manager. Employees not reachable from any root are excluded;
    see ``unreachable_employees``.
    """
    return (
        _get_reachable_employees(employees)
        .select("employee_id", "name", "role", "manager_id", "level")
        .orderBy("level", "employee_id")
    )


def unreachable_employees(employees: DataFrame) -> DataFrame:
    """Return the employees missing from the hierarchy, with the cause and the id to fix.

    That id is the manager who does not exist ('lost_manager'), or the lowest id in the cycle that
    the employee belongs to ('in_ring') or reports into ('below_ring').
    """
    chains_df = _with_manager_chains(employees.select("employee_id", "manager_id"))
    orphaned_df = chains_df.filter(col("ending") == MISSING).selectExpr(
        "employee_id", "'lost_manager' AS cause", "target AS culprit_id"
    )
    cyclic_df = find_cycles(
        _build_manager_edges(chains_df.filter(col("ending") == CYCLE))
    ).selectExpr(
        "node AS employee_id",
        "if(in_ring, 'in_ring', 'below_ring') AS cause",
        "ring_id AS culprit_id",
    )
    return orphaned_df.unionByName(cyclic_df)


def manager_team_totals(employees: DataFrame) -> DataFrame:
    """Aggregate headcount, payroll and depth over each reachable employee's descendants."""
    reachable_df = materialize(
        _get_reachable_employees(employees).selectExpr(
            "employee_id AS node", "manager_id AS parent", "salary"
        )
    )
    direct_totals_df = reachable_df.groupBy(col("parent").alias("node")).agg(
        count("*").alias("team_size"),
        F.sum("salary").cast(TOTAL_TYPE).alias("team_salary"),
    )
    # Roll up managers only, seeded with their direct report totals, to skip most rows.
    managers_df = materialize(
        reachable_df.select("node", "parent").join(direct_totals_df, "node")
    )
    team_totals_df = aggregate_subtrees(managers_df, ["team_size", "team_salary"]).join(
        managers_df.selectExpr("node", "team_size AS direct_reports"), "node"
    )
    return reachable_df.join(team_totals_df, "node", "left").select(
        col("node").alias("employee_id"),
        coalesce("direct_reports", lit(0)).alias("direct_reports"),
        coalesce("team_size", lit(0)).alias("team_size"),
        coalesce_zero("team_salary").alias("team_salary"),
        coalesce(col("height") + 1, lit(0)).cast("int").alias("team_depth"),
    )


def hierarchy_after_deletions(
    employees: DataFrame, deletions_df: DataFrame
) -> DataFrame:
    """Return each remaining employee's level before and after a set of deletions.

    ``deletions_df`` lists the employee_id values to delete. The direct reports of a deleted
    employee become roots.
    """
    deleted_ids_df = materialize(
        matching(employees.select("employee_id"), deletions_df, "employee_id")
    )
    remaining_df = materialize(
        add_match_flag(
            employees.join(deleted_ids_df, "employee_id", "left_anti"),
            deleted_ids_df.toDF("manager_id"),
            "manager_id",
            "manager_gone",
            spread_by="employee_id",
        ).selectExpr("employee_id", "if(manager_gone, NULL, manager_id) AS manager_id")
    )
    before_df, after_df = map_concurrently(
        employees.sparkSession, _with_manager_chains, [employees, remaining_df]
    )
    is_reachable = col("ending") == ROOT
    levels_before_df = before_df.filter(is_reachable).selectExpr(
        "employee_id", "level AS level_before"
    )
    return after_df.join(levels_before_df, "employee_id", "left").select(
        "employee_id",
        "manager_id",
        "level_before",
        when(is_reachable, col("level")).alias("level_after"),
        when(is_reachable, col("target")).alias("root_id"),
    )


def employee_peers(employees: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct employees who share a manager.

    The result is sorted by manager and employee. A team of n always produces n * (n - 1) rows.
    For very large teams, prefer ``team_rosters``, which gives the same information in one row
    per employee.
    """
    members_df = employees.select("manager_id", "employee_id", "name").dropna(
        subset="manager_id"
    )
    # Sort before exploding, so the sort handles one row per block of partners, not one per pair.
    return (
        with_partners(members_df, "manager_id", "employee_id")
        .orderBy("manager_id", "member.employee_id")
        .selectExpr("manager_id", "member", "explode(partners) AS peer")
        .filter("member.employee_id != peer.employee_id")
        .selectExpr(
            "member.employee_id AS emp1_id",
            "member.name AS emp1_name",
            "peer.employee_id AS emp2_id",
            "peer.name AS emp2_name",
            "manager_id",
        )
    )


def team_rosters(employees: DataFrame) -> DataFrame:
    """Return each employee who has a manager, with the number of peers under that manager."""
    peer_counts_df = employees.groupBy("manager_id").agg(
        (count("*") - 1).alias("peer_count")
    )
    members_df = employees.select("manager_id", "employee_id", "name")
    rosters_df = salted_join(
        members_df, peer_counts_df, "manager_id", "inner", spread_by="employee_id"
    )
    return rosters_df.orderBy("manager_id", "employee_id")


def _build_manager_edges(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("employee_id AS node", "manager_id AS parent")


def _with_manager_chains(employees: DataFrame) -> DataFrame:
    """Add each manager chain's ``ending`` and ``target``, and the ``level`` below that target.

    Chains are resolved for managers only, which skips most rows. Each employee then gets their
    result through a single join to their direct manager.
    """
    edges_df = _build_manager_edges(employees)
    managers_df = materialize(
        matching(edges_df, edges_df.selectExpr("parent AS node"), "node")
    )
    manager_chains_df = resolve_parent_chains(managers_df).withColumnRenamed(
        "node", "manager_id"
    )
    return salted_join(
        employees, manager_chains_df, "manager_id", "left", "employee_id"
    ).selectExpr(
        *employees.columns,
        f"if(manager_id IS NULL, '{ROOT}', coalesce(ending, '{MISSING}')) AS ending",
        "coalesce(target, manager_id, employee_id) AS target",
        "if(manager_id IS NULL, 0, int(coalesce(distance, 0)) + 1) AS level",
    )


def _get_reachable_employees(employees: DataFrame) -> DataFrame:
    """Return the employees reachable from a root, with their ``level`` and ``root_id``."""
    reachable_df = _with_manager_chains(employees).filter(col("ending") == ROOT)
    return reachable_df.withColumnRenamed("target", "root_id")
