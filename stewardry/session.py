"""SparkSession helpers and recommended configuration. The jobs also run on any other session."""

import gc
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.java_gateway import get_java_class
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Qualified names share long prefixes and sort slowly, so prefer shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run consists of many short queries, so planning and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stewardry").config(
        map=RECOMMENDED_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config option for actions inside the block and restore its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcast joins for actions inside the block.

    Spark estimates table size from compressed files, which greatly underestimates the memory that names need.
    When both sides of a join scale with the data estate, a broadcast would collect entire tables on the driver.
    """
    return session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def release_finished_jobs(spark: SparkSession) -> None:
    """Free driver memory still held for completed jobs.

    Spark releases a job's plans and broadcast variables only after both Python and the JVM have garbage collected
    them. Without an explicit GC the JVM grows its heap instead, and Spark's periodic GC runs only every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    _trim_native_memory(spark)


def _trim_native_memory(spark: SparkSession) -> None:
    """Return the JVM's freed native memory to the OS. This is a no-op if the JVM does not support the command.

    JIT-compiling the planner briefly allocates hundreds of megabytes, which glibc then retains.
    """
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java.lang
    management = gateway.jvm.javax.management
    arguments = gateway.new_array(java.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # The MBeanServer implementation class is not public, so invoke the command through its interface.
    methods = get_java_class(management.MBeanServer).getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
