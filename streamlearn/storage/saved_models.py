"""Saving and loading `pyspark.ml` pipelines, fitted or not, as ordinary saves."""

from pyspark.ml import Pipeline, PipelineModel

from streamlearn.storage.locations import Location


def save_pipeline(pipeline: Pipeline | PipelineModel, folder: Location) -> None:
    """Save all stages as one unit, in place of the folder's earlier save.

    The new save is complete before it takes the folder's name, so a failure leaves the earlier one
    in service. That one is then kept beside the folder as `_replaced-*`, to roll back to. A folder
    that holds anything but a save is refused.
    """
    if folder.names() and not _has_saved_pipeline(folder):
        raise FileExistsError(
            f"{folder.path} holds something other than a saved pipeline"
        )
    draft = folder.hidden_sibling("draft")
    pipeline.save(draft.path)
    if folder.exists():
        folder.rename_to(folder.hidden_sibling("replaced"))
    draft.rename_to(folder)


def load_model(folder: Location) -> PipelineModel:
    """Load the fitted pipeline that was last saved to a folder."""
    return PipelineModel.load(_resolve_saved_path(folder))


def load_definition(folder: Location) -> Pipeline:
    """Load the unfitted pipeline that was last saved to a folder."""
    return Pipeline.load(_resolve_saved_path(folder))


def _has_saved_pipeline(folder: Location) -> bool:
    return (folder / "metadata").exists() and (folder / "stages").exists()


def _resolve_saved_path(folder: Location) -> str:
    if not _has_saved_pipeline(folder):
        raise FileNotFoundError(f"no pipeline has been saved to {folder.path}")
    return folder.path
