"""Read settings from the environment to keep secrets out of command lines and query plans."""

from collections.abc import Mapping

from snapledger.errors import MissingSettings
from snapledger.sinks.database import Database

_DATABASE_SETTINGS = (
    "DB_URL",
    "DB_NAME",
    "DB_HOST",
    "DB_PORT",
    "DB_USER",
    "DB_PASSWORD",
)

# PostgreSQL connection defaults, overridden by DB_HOST and DB_PORT.
DEFAULT_DB_HOST = "postgres"
DEFAULT_DB_PORT = "5432"


def require_settings(**settings: object) -> None:
    """Raise MissingSettings listing every setting that is unset or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettings(missing)


def database_settings(environ: Mapping[str, str]) -> dict[str, str | None]:
    """Return the required database settings, or an empty dict if no database is configured."""
    if not any(environ.get(name) for name in _DATABASE_SETTINGS):
        return {}
    database_key = "DB_URL" if environ.get("DB_URL") else "DB_NAME"
    return {
        name: environ.get(name) for name in (database_key, "DB_USER", "DB_PASSWORD")
    }


def database_from_env(environ: Mapping[str, str]) -> Database | None:
    """Return the database at DB_URL, else the PostgreSQL database DB_NAME, or None if unconfigured.

    DB_DRIVER sets the JDBC driver class for databases other than PostgreSQL.
    """
    config = database_settings(environ)
    if not config:
        return None
    require_settings(**config)
    host = environ.get("DB_HOST") or DEFAULT_DB_HOST
    port = environ.get("DB_PORT") or DEFAULT_DB_PORT
    url = config.get("DB_URL") or f"jdbc:postgresql://{host}:{port}/{config['DB_NAME']}"
    return Database(
        url, config["DB_USER"], config["DB_PASSWORD"], driver=environ.get("DB_DRIVER")
    )
