"""Standard normal quantile as a native Column expression.

Spark has no inverse normal CDF.  This is Wichura's algorithm AS 241
(PPND16, Applied Statistics 37(3), 1988), a rational approximation accurate
to about 1e-16, written with ``when`` and Horner polynomials so that it
stays inside whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# AS 241 coefficients, highest power first, as published by Wichura (1988).
# Central region |p - 0.5| <= 0.425: numerator and denominator in r.
_CENTRAL_NUM = [
    2.5090809287301226727e3,
    3.3430575583588128105e4,
    6.7265770927008700853e4,
    4.5921953931549871457e4,
    1.3731693765509461125e4,
    1.9715909503065514427e3,
    1.3314166789178437745e2,
    3.3871328727963666080e0,
]
_CENTRAL_DEN = [
    5.2264952788528545610e3,
    2.8729085735721942674e4,
    3.9307895800092710610e4,
    2.1213794301586595867e4,
    5.3941960214247511077e3,
    6.8718700749205790830e2,
    4.2313330701600911252e1,
    1.0,
]
# Intermediate tail, r = sqrt(-ln(min(p, 1 - p))) <= 5.
_NEAR_NUM = [
    7.74545014278341407640e-4,
    2.27238449892691845833e-2,
    2.41780725177450611770e-1,
    1.27045825245236838258e0,
    3.64784832476320460504e0,
    5.76949722146069140550e0,
    4.63033784615654529590e0,
    1.42343711074968357734e0,
]
_NEAR_DEN = [
    1.05075007164441684324e-9,
    5.47593808499534494600e-4,
    1.51986665636164571966e-2,
    1.48103976427480074590e-1,
    6.89767334985100004550e-1,
    1.67638483018380384940e0,
    2.05319162663775882187e0,
    1.0,
]
# Far tail, r > 5.
_FAR_NUM = [
    2.01033439929228813265e-7,
    2.71155556874348757815e-5,
    1.24266094738807843860e-3,
    2.65321895265761230930e-2,
    2.96560571828504891230e-1,
    1.78482653991729133580e0,
    5.46378491116411436990e0,
    6.65790464350110377720e0,
]
_FAR_DEN = [
    2.04426310338993978564e-15,
    1.42151175831644588870e-7,
    1.84631831751005468180e-5,
    7.86869131145613259100e-4,
    1.48753612908506148525e-2,
    1.36929880922735805310e-1,
    5.99832206555887937690e-1,
    1.0,
]


def _horner(coefficients: list[float], r: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * r + F.lit(c)
    return acc


def normal_quantile(p: Column | str) -> Column:
    """z with Phi(z) = p for p in (0, 1); NULL outside that range."""
    p = F.col(p) if isinstance(p, str) else p
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(_CENTRAL_NUM, r_central) / _horner(_CENTRAL_DEN, r_central)

    tail_p = F.when(q <= 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    r_near = r - F.lit(1.6)
    r_far = r - F.lit(5.0)
    tail = F.when(
        r <= 5.0, _horner(_NEAR_NUM, r_near) / _horner(_NEAR_DEN, r_near)
    ).otherwise(_horner(_FAR_NUM, r_far) / _horner(_FAR_DEN, r_far))
    signed_tail = F.when(q < 0, -tail).otherwise(tail)

    inside = (p > 0) & (p < 1)
    return F.when(~inside | p.isNull(), F.lit(None).cast("double")).when(
        F.abs(q) <= 0.425, central
    ).otherwise(signed_tail)


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Adds ``out = normal_quantile(p)``, computing each shared term once.

    The polynomial arguments are staged as their own columns.  Catalyst keeps
    a projection that is referenced many times apart instead of inlining it,
    so every term is evaluated once per row and the generated code stays
    small enough for whole-stage code generation.
    """
    u = F.col(p)
    staged = (
        df.withColumn("_nq_q", u - F.lit(0.5))
        .withColumn("_nq_rc", F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q"))
        .withColumn(
            "_nq_rt",
            F.sqrt(-F.log(F.when(F.col("_nq_q") <= 0, u).otherwise(F.lit(1.0) - u))),
        )
        .withColumn("_nq_rn", F.col("_nq_rt") - F.lit(1.6))
        .withColumn("_nq_rf", F.col("_nq_rt") - F.lit(5.0))
    )
    q, rc, rt, rn, rf = (F.col(c) for c in ("_nq_q", "_nq_rc", "_nq_rt", "_nq_rn", "_nq_rf"))
    central = q * _horner(_CENTRAL_NUM, rc) / _horner(_CENTRAL_DEN, rc)
    tail = F.when(rt <= 5.0, _horner(_NEAR_NUM, rn) / _horner(_NEAR_DEN, rn)).otherwise(
        _horner(_FAR_NUM, rf) / _horner(_FAR_DEN, rf)
    )
    z = (
        F.when(u.isNull() | (u <= 0) | (u >= 1), F.lit(None).cast("double"))
        .when(F.abs(q) <= 0.425, central)
        .when(q < 0, -tail)
        .otherwise(tail)
    )
    return staged.withColumn(out, z).drop("_nq_q", "_nq_rc", "_nq_rt", "_nq_rn", "_nq_rf")
