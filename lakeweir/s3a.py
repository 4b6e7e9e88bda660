"""Hadoop's settings for an S3 store, in the terms of Arrow's file system, so that both reach the same store."""

from collections.abc import Mapping

PREFIX = "fs.s3a."

_S3A_TO_ARROW_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint.region": "region",
}


def build_arrow_options(
    settings: Mapping[str, str], bucket: str
) -> dict[str, str | bool]:
    """Arguments for ``pyarrow.fs.S3FileSystem``, from settings named without their prefix.

    As in Hadoop, ``bucket.<name>.…`` overrides a setting for one bucket. Without keys, both fall back on the
    environment and on the machine's role.
    """
    own = f"bucket.{bucket}."
    settings = {
        **settings,
        **{
            name[len(own) :]: value
            for name, value in settings.items()
            if name.startswith(own)
        },
    }
    options = {
        option: settings[name]
        for name, option in _S3A_TO_ARROW_OPTIONS.items()
        if settings.get(name)
    }
    scheme, _, host = settings.get("endpoint", "").rpartition("://")
    options["scheme"] = scheme or (
        "http"
        if settings.get("connection.ssl.enabled", "").lower() == "false"
        else "https"
    )
    if host:
        options["endpoint_override"] = host.rstrip("/")
        options["force_virtual_addressing"] = (
            settings.get("path.style.access", "").lower() != "true"
        )
    return options
