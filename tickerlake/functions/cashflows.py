"""Internal rate of return (IRR) for an array of cash flows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    exp,
    lit,
    ln,
    sequence,
    struct,
    transform,
    when,
)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13
# A final step below this threshold is rounding error rather than a failure to converge.
_CONVERGENCE_THRESHOLD = 1e-9


def internal_growth_factor(inflows: Column) -> Column:
    """Solve for the annual growth factor g at which the inflows, discounted by `g ^ years`, sum to the initial outlay.

    `inflows` is an array of structs with `years` (time since the outlay) and `log_share` (`ln(inflow / outlay)`).
    Newton's method is applied to the log present value as a function of ln g, which is convex and decreasing. The
    initial guess is the highest rate at which a single inflow repays the outlay, so the iterates increase monotonically
    to the root. Returns null if the method does not converge within the iteration limit.
    """

    def newton_step(rate: Column) -> Column:
        def accumulate(acc: Column, flow: Column) -> Column:
            present_value = exp(flow["log_share"] - rate * flow["years"])
            value = acc["value"] + present_value
            duration = acc["duration"] + present_value * flow["years"]
            return struct(value.alias("value"), duration.alias("duration"))

        def update_rate(acc: Column) -> Column:
            step = ln(acc["value"]) * acc["value"] / acc["duration"]
            return struct((rate + step).alias("rate"), step.alias("step"))

        return aggregate(
            inflows,
            struct(lit(0.0).alias("value"), lit(0.0).alias("duration")),
            accumulate,
            update_rate,
        )

    initial_rate = array_max(
        transform(inflows, lambda flow: flow["log_share"] / flow["years"])
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_ITERATIONS)),
        struct(initial_rate.alias("rate"), lit(1.0).alias("step")),
        lambda state, _: when(
            state["step"] > _TOLERANCE, newton_step(state["rate"])
        ).otherwise(state),
        lambda state: when(state["step"] <= _CONVERGENCE_THRESHOLD, exp(state["rate"])),
    )
