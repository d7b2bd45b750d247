"""Load the detail store's order property table, one property after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.merge import insert_select
from quarry.operators.modeling import lookup
from quarry.plans import dds
from quarry.runtime import materialize, scratch_path
from quarry.sources import staging

#: Loads of the property table, in order, and the name of the property that each fills.
LOADED_PROPERTIES = {
    "prop_postal_code": "order_postal_code",
    "prop_return_flag": "order_return_flag",
    "prop_order_date": "order_date",
    "prop_ship_date": "order_ship_date",
    "prop_employee": "order_employee",
}


def named_property(rows: DataFrame, name: str, dictionary: DataFrame) -> DataFrame:
    """Property rows under the id that ``dictionary`` has for ``name``."""
    named = rows.drop("property_id").withColumn("property_name", F.lit(name))
    found = lookup(named, dictionary, {"property_name": "property_name"}, {"property_id": "property_id"}, "left")
    return found.select("order_id", "property_id", *dds.VALUE_COLUMNS)


def load_order_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Append all five properties to one stored table, link ids continuing; read back with codes and names."""
    lines, people = staging.order_lines(spark, folder), staging.region_managers(spark, folder)
    dds.require_loads(lines, ["orders"])
    orders = materialize(dds.orders(lines), "orders")
    employee = materialize(dds.employee(lines, people, dds.single_dictionary(lines, "dict_region")), "employee")
    dictionary = materialize(dds.dict_property(spark), "dict-property")
    path, schema = scratch_path(spark, "order-properties"), dds.SPECS["order_properties"].schema
    for load, name in LOADED_PROPERTIES.items():
        if load == "prop_return_flag":
            rows = dds.return_flag_rows(staging.order_returns(spark, folder), orders)
        else:
            rows = dds.property_load(lines, load, orders, people, employee)
        rows = named_property(rows, name, dictionary)
        insert_select(rows, path, schema, rows.columns, key="link_id")
    stored = spark.read.schema(schema).parquet(path)
    stored = lookup(stored, orders, {"order_id": "order_id"}, {"order_num": "order_num"}, "left")
    # few rows hold an employee; the others don't take part in the join
    employed = F.col("value_int").isNotNull()
    names = employee.select(F.col("employee_id").alias("value_int"), "employee_name")
    columns = ("link_id", "order_num", "property_id", "value_date", "value_text", "employee_name")
    with_employee = stored.where(employed).join(names, "value_int", "left").select(*columns)
    return with_employee.unionByName(stored.where(~employed).withColumn("employee_name", F.lit(None).cast("string")).select(*columns))
