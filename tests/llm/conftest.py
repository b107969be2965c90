"""Configure Hypothesis so that property tests are deterministic regardless of machine load."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "repeatable", derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("repeatable")
