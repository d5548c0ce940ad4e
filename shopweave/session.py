"""Spark session setup tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning time for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shopweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def release_driver_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Compiling code for many plans leaves hundreds of megabytes held by the C allocator, which count
    against a container's memory limit. This is a no-op on JVMs without ``System.trim_native_heap``.
    """
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java.lang
    management = gateway.jvm.javax.management
    with suppress(Py4JError):
        invoke_args = gateway.new_array(java.Object, 4)
        invoke_args[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # The platform MBean server's class is private, so invoke it through its interface.
        methods = java.Class.forName("javax.management.MBeanServer").getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
