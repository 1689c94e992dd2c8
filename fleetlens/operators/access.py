"""Who may do what: roles and permissions of logins and database users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

SCOPE = ["server_id", "database_id"]
PRINCIPAL = [*SCOPE, "principal_id"]
LOGIN_TYPES = ("S", "U", "G")
SYSTEM_PRINCIPALS = 4  # a database's own principals have ids up to this


def clean_principals(principals: DataFrame) -> DataFrame:
    return principals.dropDuplicates(PRINCIPAL)


def direct_roles(principals: DataFrame) -> DataFrame:
    """``(scope, principal_id, role_id, role_name)``: the roles each principal belongs to; ids of no role are ignored."""
    member = principals.select(*PRINCIPAL, F.explode(F.array_distinct("role_principal_ids")).alias("role_id"))
    roles = principals.filter(F.col("type") == "R").select(*SCOPE, F.col("principal_id").alias("role_id"), F.col("name").alias("role_name"))
    return member.join(roles, [*SCOPE, "role_id"]).select(*PRINCIPAL, "role_id", "role_name")


def all_roles(principals: DataFrame) -> DataFrame:
    """``(scope, principal_id, role_id)``: every role a principal belongs to, directly or through other roles.

    Each round joins the memberships found so far with themselves, which
    doubles the steps covered, until none is new.  Circular membership ends
    there too, as it adds none.
    """
    checkpoint_dir(principals.sparkSession)
    found = direct_roles(principals).select(*PRINCIPAL, "role_id").checkpoint()
    size = found.count()
    while size:
        onward = found.select(*SCOPE, F.col("principal_id").alias("role_id"), F.col("role_id").alias("next_id"))
        further = found.join(onward, [*SCOPE, "role_id"]).select(*PRINCIPAL, F.col("next_id").alias("role_id"))
        found = found.unionByName(further).distinct().checkpoint()
        before, size = size, found.count()
        if size == before:
            break
    return found


def _listed(items: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(items)), ", ")


def principal_roles(principals: DataFrame) -> DataFrame:
    """Role and permission lists per login, and per database user that is neither a system principal nor a fixed role.

    Roles are those a principal belongs to directly, by name.  Permissions
    read ``permission(grantor)``.  Without any, a login shows ``NO ROLE
    ASSIGNED``, and everything else ``N/A``.
    """
    p = clean_principals(principals)
    roles = direct_roles(p).groupBy(*PRINCIPAL).agg(_listed(F.col("role_name")).alias("roles"))
    grantors = p.select(*SCOPE, F.col("principal_id").alias("grantor_principal_id"), F.col("name").alias("grantor"))
    granted = p.select(*PRINCIPAL, F.inline("permissions")).join(grantors, [*SCOPE, "grantor_principal_id"], "left").groupBy(*PRINCIPAL).agg(
        _listed(F.concat("permission_name", F.lit("("), F.coalesce("grantor", F.lit("")), F.lit(")"))).alias("permissions"))
    login = (F.col("database_id") == 0) & F.col("type").isin(*LOGIN_TYPES)
    user = (F.col("database_id") > 0) & (F.col("principal_id") > SYSTEM_PRINCIPALS) & ~F.col("is_fixed_role")
    shown = p.filter(login | user).drop("permissions").join(roles, PRINCIPAL, "left").join(granted, PRINCIPAL, "left")
    none = F.when(F.col("database_id") == 0, "NO ROLE ASSIGNED").otherwise("N/A")
    return shown.select(*PRINCIPAL, F.when(F.col("database_id") == 0, "login").otherwise("user").alias("kind"), "name", "type", "is_disabled",
                        F.coalesce("roles", none).alias("roles"), F.coalesce("permissions", F.lit("N/A")).alias("permissions"))


def access_audit(principals: DataFrame) -> DataFrame:
    """Every permission a login holds in every database of its server, and whether it holds it directly.

    A login acts as itself on the server, and in a database as every principal
    with its ``sid``.  It holds their permissions and those of all roles they
    belong to, through however many other roles.
    """
    p = clean_principals(principals)
    logins = p.filter((F.col("database_id") == 0) & F.col("type").isin(*LOGIN_TYPES)).select(
        "server_id", F.col("principal_id").alias("login_id"), F.col("name").alias("login_name"), "sid")
    on_server = logins.select("server_id", "login_id", "login_name", F.lit(0).alias("database_id"), F.col("login_id").alias("principal_id"))
    in_databases = p.filter(F.col("database_id") != 0).select(*PRINCIPAL, "sid").join(logins, ["server_id", "sid"]).select(on_server.columns)
    acting = on_server.unionByName(in_databases)
    through = acting.join(all_roles(p), PRINCIPAL).drop("principal_id").withColumnRenamed("role_id", "principal_id")
    sources = acting.withColumn("is_direct", F.lit(True)).unionByName(through.distinct().withColumn("is_direct", F.lit(False)))
    held = p.select(*PRINCIPAL, F.explode(F.array_distinct("permissions.permission_name")).alias("permission_name")).filter(
        F.col("permission_name").isNotNull())
    return sources.join(held, PRINCIPAL).groupBy("server_id", F.col("login_id").alias("principal_id"), "login_name", "database_id", "permission_name").agg(
        F.bool_or("is_direct").alias("is_direct")).select("server_id", "principal_id", "login_name", "database_id", "permission_name", "is_direct")
