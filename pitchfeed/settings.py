"""Settings validation that lets a job fail fast, before writing any output."""


class InvalidSettingError(ValueError):
    """Raised when a setting has an invalid value."""


class MissingSettingsError(InvalidSettingError):
    """Raised with the names of all required settings that have no value."""

    def __init__(self, names: list[str]) -> None:
        super().__init__(f"no value for required settings: {', '.join(names)}")
        self.names = names


def require_settings(**settings: object) -> None:
    """Raise :class:`MissingSettingsError` if any of the given settings is ``None`` or an empty string."""
    missing_names = [
        name for name, value in settings.items() if value is None or value == ""
    ]
    if missing_names:
        raise MissingSettingsError(missing_names)
