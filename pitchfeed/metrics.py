"""Resource usage metrics for a run: wall time, CPU and memory."""

import time
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from pitchfeed.session import is_local_mode


class RunCost(NamedTuple):
    execution_time: float
    cpu_percent: float
    memory_usage_mb: float

    def __str__(self) -> str:
        return f"{self.execution_time:.2f} s, {self.cpu_percent:.0f}% CPU, {self.memory_usage_mb:.0f} MB"


class TaskUsage(NamedTuple):
    """Total task CPU time, and the peak execution memory of concurrent tasks in any one stage."""

    cpu_seconds: float
    memory_bytes: float


class CostMeter:
    """Measures application-wide resource usage from the meter's creation until :meth:`read`.

    CPU covers the driver's JVM and Python processes and all tasks, wherever they run; 100% is one fully used core.
    Memory covers the driver's used JVM heap and the tasks' peak execution memory. Spark retains only the latest
    1,000 stages, so read the meter after every batch of a long run.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._context = spark.sparkContext._jsc.sc()
        self._first_stage = self._context.dagScheduler().nextStageId()
        self._open_stages: set[int] = set()
        self._tasks = TaskUsage(0.0, 0.0)
        self._started = time.perf_counter()
        self._cpu_at_start = self._own_cpu_seconds()

    def read(self) -> RunCost:
        driver_cpu = self._own_cpu_seconds() - self._cpu_at_start
        elapsed = time.perf_counter() - self._started
        runtime = self._spark._jvm.java.lang.Runtime.getRuntime()
        task_usage = self.read_tasks()
        # In local mode tasks run inside the driver JVM, so avoid double-counting them.
        combine = max if is_local_mode(self._spark) else sum
        memory_bytes = combine(
            [runtime.totalMemory() - runtime.freeMemory(), task_usage.memory_bytes]
        )
        return RunCost(
            elapsed,
            100 * combine([driver_cpu, task_usage.cpu_seconds]) / elapsed,
            memory_bytes / 2**20,
        )

    def read_tasks(self) -> TaskUsage:
        """Return the aggregated task metrics of the stages that have finished so far."""
        self._context.listenerBus().waitUntilEmpty()
        next_stage = self._context.dagScheduler().nextStageId()
        stage_ids, self._open_stages = [
            *self._open_stages,
            *range(self._first_stage, next_stage),
        ], set()
        self._first_stage = next_stage
        for stage_id in stage_ids:
            if self._context.statusTracker().getStageInfo(stage_id).isDefined():
                self._count(stage_id)
        return self._tasks

    def _count(self, stage_id: int) -> None:
        try:
            stage = self._context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # Spark evicts stages asynchronously, so a stage it has just reported may already be gone.
            if (
                error.java_exception.getClass().getName()
                == "java.util.NoSuchElementException"
            ):
                return
            raise
        if stage.status().toString() in ("ACTIVE", "PENDING"):
            self._open_stages.add(stage_id)
            return
        concurrent_fraction = min(
            self._context.defaultParallelism() / max(stage.numTasks(), 1), 1
        )
        self._tasks = TaskUsage(
            self._tasks.cpu_seconds + stage.executorCpuTime() / 1e9,
            max(
                self._tasks.memory_bytes,
                stage.peakExecutionMemory() * concurrent_fraction,
            ),
        )

    def _own_cpu_seconds(self) -> float:
        jvm_time = (
            self._spark._jvm.java.lang.ProcessHandle.current().info().totalCpuDuration()
        )
        return (
            jvm_time.get().toMillis() / 1000 if jvm_time.isPresent() else 0.0
        ) + time.process_time()
