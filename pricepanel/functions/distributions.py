"""Probability distributions that Spark SQL lacks, as closed-form column expressions.

Each function takes a column name or a SQL expression. Keep expressions short, as they are inlined multiple times.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients of W. J. Cody's rational approximations to the normal CDF
# (Mathematics of Computation 23, 1969), highest power first.
CDF_CENTRE = (
    (
        0.065682337918207449113,
        2.2352520354606839287,
        161.02823106855587881,
        1067.6894854603709582,
        18154.981253343561249,
    ),
    (
        1.0,
        47.20258190468824187,
        976.09855173777669322,
        10260.932208618978205,
        45507.789335026729956,
    ),
)
CDF_TAIL = (
    (
        1.0765576773720192317e-8,
        0.39894151208813466764,
        8.8831497943883759412,
        93.506656132177855979,
        597.27027639480026226,
        2494.5375852903726711,
        6848.1904505362823326,
        11602.651437647350124,
        9842.7148383839780218,
    ),
    (
        1.0,
        22.266688044328115691,
        235.38790178262499861,
        1519.377599407554805,
        6485.558298266760755,
        18615.571640885098091,
        34900.952721145977266,
        38912.003286093271411,
        19685.429676859990727,
    ),
)

# Coefficients of M. J. Wichura's normal quantile function (Applied Statistics 37, 1988, AS 241), in the same layout.
QUANTILE_CENTRE = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
QUANTILE_TAIL = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)


def _horner(x: str, coefficients: Sequence[float]) -> str:
    return reduce(
        lambda acc, coeff: f"({acc} * ({x}) + {coeff!r}D)",
        coefficients[1:],
        f"{coefficients[0]!r}D",
    )


def _rational(x: str, coefficients: tuple[Sequence[float], Sequence[float]]) -> str:
    return f"({_horner(x, coefficients[0])} / {_horner(x, coefficients[1])})"


def polynomial(x: str, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients ordered highest power first."""
    return F.expr(_horner(x, coefficients))


def normal_cdf(z: str) -> Column:
    """Evaluate the standard normal CDF at ``z``, to an absolute error of 1e-15."""
    # The tail underflows to 0 before 40; capping there keeps its polynomials from overflowing.
    abs_z = f"least(abs({z}), 40D)"
    z_squared = f"{abs_z} * {abs_z}"
    centre = f"0.5D + ({z}) * {_rational(z_squared, CDF_CENTRE)}"
    tail = f"exp({z_squared} / -2) * {_rational(abs_z, CDF_TAIL)}"
    return F.expr(
        f"if({abs_z} <= 0.66291D, {centre}, double(({z}) > 0) - sign({z}) * {tail})"
    )


def normal_quantile(p: str) -> Column:
    """Evaluate the inverse of ``normal_cdf``, to double precision for ``p`` at least 1e-11 away from 0 and 1."""
    offset = f"(({p}) - 0.5D)"
    centre = _rational(f"0.180625D - {offset} * {offset}", QUANTILE_CENTRE)
    tail = _rational(f"sqrt(-ln(least({p}, 1 - ({p})))) - 1.6D", QUANTILE_TAIL)
    return F.expr(
        f"if(abs({offset}) <= 0.425D, {offset} * {centre}, sign({offset}) * {tail})"
    )


def kolmogorov_tail(x: str) -> Column:
    """Evaluate the survival function of the limiting Kolmogorov distribution at a positive ``x``.

    Uses one theta series for ``x < 1`` and another otherwise; each reaches double precision within five terms.
    """
    small_x_series = " + ".join(
        f"exp(-pow({k} * pi() / ({x}), 2) / 8)" for k in (1, 3, 5)
    )
    large_x_series = " + ".join(
        f"{(-1) ** (k - 1)} * exp(-2 * pow({k} * ({x}), 2))" for k in range(1, 6)
    )
    return F.expr(
        f"if(({x}) < 1, 1 - ({small_x_series}) * sqrt(2 * pi()) / ({x}), 2 * ({large_x_series}))"
    )
