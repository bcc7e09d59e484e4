"""Small file-system operations used by the table writers.

Spark has no public API for renaming or deleting folders, so the writers use
the Hadoop file system that Spark itself reads and writes through.  A path
therefore means the same here and in ``spark.read``: one without a scheme lies
on the session's default file system, and every store that Spark is set up for
works.  Only paths the library created in the same run are ever deleted.
"""

from __future__ import annotations

from pyspark import SparkContext


def _resolve(path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    sc = SparkContext.getOrCreate()
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def exists(path: str) -> bool:
    """Whether a file or folder exists."""
    filesystem, p = _resolve(path)
    return filesystem.exists(p)


def is_file(path: str) -> bool:
    """Whether ``path``, which must exist, is a single file."""
    filesystem, p = _resolve(path)
    return filesystem.getFileStatus(p).isFile()


def move(src: str, dst: str) -> None:
    """Rename a file or folder (atomic where the file system renames atomically)."""
    filesystem, s = _resolve(src)
    _, d = _resolve(dst)
    if filesystem.exists(d):  # a rename would put the source inside an existing folder
        raise FileExistsError(dst)
    filesystem.mkdirs(d.getParent())
    if not filesystem.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_tree(path: str) -> None:
    """Remove a file or folder the caller created."""
    filesystem, p = _resolve(path)
    filesystem.delete(p, True)


def parent_and_name(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and last name."""
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    return trimmed[:cut], trimmed[cut + 1:]


def list_data_files(folder: str) -> list[str]:
    """Files directly in ``folder`` whose names do not start with '.' or '_'."""
    filesystem, p = _resolve(folder)
    if not filesystem.exists(p):
        return []
    found = [s.getPath() for s in filesystem.listStatus(p) if s.isFile()]
    return [f.toString() for f in found if not f.getName().startswith((".", "_"))]


def folder_names(folder: str, prefix: str) -> list[str]:
    """Names of the folders directly in ``folder`` that start with ``prefix``."""
    filesystem, p = _resolve(folder)
    found = [s.getPath().getName() for s in filesystem.listStatus(p) if s.isDirectory()]
    return sorted(n for n in found if n.startswith(prefix))


def uri(path: str) -> str:
    """The full address of ``path``, with its file system."""
    filesystem, p = _resolve(path)
    return filesystem.makeQualified(p).toUri().toString().replace("file:/", "file:///", 1).replace("file://///", "file:///", 1)


def walk(root: str) -> list[tuple[str, bool]]:
    """Every entry below ``root``, relative to it, and whether it is a folder."""
    filesystem, p = _resolve(root)
    found, open_folders = [], [("", p)]
    while open_folders:
        above, folder = open_folders.pop()
        for status in filesystem.listStatus(folder):
            name = above + status.getPath().getName()
            found.append((name, status.isDirectory()))
            if status.isDirectory():
                open_folders.append((name + "/", status.getPath()))
    return found


def make_dirs(folder: str) -> None:
    """Create a folder and its parents."""
    filesystem, p = _resolve(folder)
    filesystem.mkdirs(p)


def move_files_into(src_folder: str, dst_folder: str) -> None:
    """Move the data files of ``src_folder`` into ``dst_folder`` (created if missing)."""
    make_dirs(dst_folder)
    for path in list_data_files(src_folder):
        move(path, dst_folder.rstrip("/") + "/" + path.rsplit("/", 1)[1])
