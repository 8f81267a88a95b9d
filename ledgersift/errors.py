"""Exceptions that abort a job."""


class SnapshotError(RuntimeError):
    """Raised when a feed is empty or the inputs do not belong to the same batch."""


class ValidationError(RuntimeError):
    """Raised when a check that protects downstream layers fails."""


class QualityGateError(ValidationError):
    """Raised to abort a refresh when blocking ``checks`` fail in a quality ``gate`` that was not waived."""

    def __init__(self, gate: str, checks: list[str]):
        super().__init__(f"The {gate} gate stopped the refresh: {', '.join(checks)}")
        self.gate, self.checks = gate, checks


class PolicyError(ValueError):
    """Raised when a request or table would expose or combine data in violation of policy."""
