"""Helpers for returning freed memory to the operating system.

Allocators retain freed memory, which still counts towards a container's memory limit. Without trimming, the peak usage
of steps that never ran concurrently would accumulate over a long session.
"""

import ctypes
import platform
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def trim_python_heap() -> None:
    """Release this process's free C heap memory to the OS. Only glibc requires an explicit trim."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def trim_jvm_native_heap(spark: SparkSession) -> None:
    """Release the driver JVM's free native memory to the OS. Most of it is left over from compiling planner code.

    Runs the equivalent of `jcmd System.trim_native_heap` in-process. This is a no-op on JVMs without that command.
    """
    jvm = spark.sparkContext._jvm
    new_array = spark.sparkContext._gateway.new_array
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot resolve methods on JDK-internal classes, so look up `invoke` on the public interface by reflection.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = new_array(jvm.java.lang.Object, invoke_method.getParameterCount())
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)
