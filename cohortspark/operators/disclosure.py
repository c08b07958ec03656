"""Disclosure control for released data: small-cell masking, pseudonymisation and date shifting."""

import hashlib
import pickle
import sys
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe, materialize
from cohortspark.vocabulary import PATIENT_KEY

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gaussian elimination is exact modulo this prime, whereas floating point would need a tolerance.
PRIME = 2**61 - 1
HMAC_BLOCK_BYTES = 64

Cell = tuple[str | None, ...]
# A linear combination of unknown counts, as a mapping from variable to coefficient.
LinearTerms = dict[Hashable, int]
# The residual terms of a site's masked cells, and the site's small cells.
SiteMasking = tuple[dict[Cell, LinearTerms], set[Cell]]


def mask_small_cells(
    cube: DataFrame, dimensions: Sequence[str], threshold: int
) -> DataFrame:
    """Add a ``masked`` flag to an outcome cube and set the counts of masked rows to null.

    A row is small if its total, with-outcome or without-outcome patient count is between 1 and
    ``threshold``. Small rows are masked (primary suppression), along with just enough others
    (complementary suppression) that no small row is a linear combination of the published rows.
    Each subtotal is treated as the sum of its leaf rows.

    The first dimension must be the site. Each site is processed in a task, followed by the
    cross-site subtotals, whose number does not grow with the number of sites or patients.
    """
    cube = materialize(cube)
    cell = F.array(*(F.col(name).cast("string") for name in dimensions))
    patients = F.col("patients")
    cases = F.col("pasc_patients")
    is_small = F.exists(
        F.array(patients, cases, patients - cases),
        lambda count: count.between(1, threshold),
    )
    cells_df = cube.select(
        cell[0].alias("site"), cell.alias("cell"), patients, is_small.alias("small")
    )
    site_masks_df = materialize(
        cells_df.filter(F.isnotnull("site"))
        .groupBy("site")
        .applyInArrow(_mask_site_cells, "cells array<array<string>>, sums binary")
    )
    masked_subtotals = _select_subtotals_to_mask(
        cells_df.filter(F.isnull("site")).toArrow(),
        (
            pickle.loads(payload)
            for (payload,) in site_masks_df.select("sums").toLocalIterator()
        ),
    )
    masks_df = site_masks_df.select(
        F.explode("cells").alias("hidden_cell")
    ).unionByName(
        create_local_dataframe(
            cube.sparkSession, zip(masked_subtotals), "hidden_cell array<string>"
        )
    )
    is_masked = F.isnotnull("hidden_cell")
    count_cols = [name for name in cube.columns if name not in dimensions]
    published_counts = (
        F.when(~is_masked, F.col(name)).alias(name) for name in count_cols
    )
    joined_df = cube.join(masks_df, cell == F.col("hidden_cell"), "left")
    return joined_df.select(*dimensions, is_masked.alias("masked"), *published_counts)


def select_cells_to_mask(
    cells: Sequence[Cell],
    small_cells: Collection[Cell],
    cell_terms: dict[Cell, LinearTerms] | None = None,
) -> set[Cell]:
    """Return the cells to mask, greedily publishing in order those that disclose no small cell.

    None in a cell stands for all values of that dimension. Each unpublished cell is tracked as a
    sum of leaf cells, reduced by eliminating the published cells. A cell discloses a small cell
    if their residuals are proportional.

    Args:
        cell_terms: Current residual terms of ``cells`` and ``small_cells``; modified in place.
    """
    residuals = _build_cell_sum_terms(cells) if cell_terms is None else cell_terms
    cells_by_var: dict[Hashable, set[Cell]] = defaultdict(set)
    for cell, terms in residuals.items():
        for var in terms:
            cells_by_var[var].add(cell)

    for cell in (cell for cell in cells if cell not in small_cells and residuals[cell]):
        terms = dict(residuals[cell])
        pivot = min(terms, key=lambda var: len(cells_by_var[var]))
        if any(
            _are_proportional(terms, residuals[c])
            for c in cells_by_var[pivot]
            if c in small_cells
        ):
            continue
        for other in list(cells_by_var[pivot]):
            _eliminate(residuals[other], pivot, terms)
            for var in terms:
                if var in residuals[other]:
                    cells_by_var[var].add(other)
                else:
                    cells_by_var[var].discard(other)
    return {cell for cell in cells if cell in small_cells or residuals[cell]}


def with_pseudonyms(
    patients: DataFrame, secret: bytes, max_shift_days: int
) -> DataFrame:
    """Add ``release_id`` and ``shift_days`` (at least 1), deterministic per patient and secret."""
    shift_hash = F.conv(F.substring(_hmac_sha256(secret, "shift"), 1, 15), 16, 10).cast(
        "bigint"
    )
    return patients.withColumns(
        {
            "release_id": _hmac_sha256(secret, "pseudonym"),
            "shift_days": (shift_hash % max_shift_days + 1).cast("int"),
        }
    )


def _mask_site_cells(rows: pa.Table) -> pa.Table:
    """Return a single row with a site's masked cells and its pickled ``SiteMasking``."""
    cells, small_cells = _sort_cells_by_size(rows)
    cell_terms = _build_cell_sum_terms(cells)
    masked_cells = list(select_cells_to_mask(cells, small_cells, cell_terms))
    masked_array = pa.array([masked_cells], pa.list_(pa.list_(pa.string())))
    site_masking = {cell: cell_terms[cell] for cell in masked_cells}, small_cells
    return pa.table({"cells": masked_array, "sums": [pickle.dumps(site_masking)]})


def _select_subtotals_to_mask(
    rows: pa.Table, sites: Iterable[SiteMasking]
) -> set[Cell]:
    """Return the cross-site subtotals that are small or would disclose a small cell."""
    cells, small_cells = _sort_cells_by_size(rows)
    cell_terms: dict[Cell, LinearTerms] = {cell: {} for cell in cells}
    for site_terms, site_small_cells in _select_representative_sites(sites):
        small_cells |= site_small_cells
        for cell, terms in site_terms.items():
            scoped_terms = {(cell[0], var): coeff for var, coeff in terms.items()}
            cell_terms[(None, *cell[1:])].update(scoped_terms)
            if cell in site_small_cells:
                cell_terms[cell] = scoped_terms
    if not all(cell_terms[cell] for cell in small_cells):
        raise ValueError(
            "The cube is inconsistent: a small subtotal is small at no site"
        )
    return select_cells_to_mask(cells, small_cells, cell_terms)


def _select_representative_sites(sites: Iterable[SiteMasking]) -> Iterator[SiteMasking]:
    """Yield a subset of sites that produces the same masks, at most two per trait combination.

    Each unknown in a site adds uncertainty to the subtotals along some vector. A site is skipped if
    two disjoint groups of sites each already span all its vectors. Whichever site an attacker
    targets, one intact group provides as much uncertainty as the skipped site would, and no
    subtotal can isolate the skipped site.
    """
    bases: tuple[dict[Hashable, LinearTerms], ...] = {}, {}
    for cell_terms, small_cells in sites:
        vectors: dict[Hashable, LinearTerms] = defaultdict(dict)
        for cell in (cell for cell in cell_terms if None not in cell):
            for var, coeff in cell_terms[cell].items():
                vectors[var][cell[1:]] = coeff
        if any(_extend_basis(basis, vectors.values()) for basis in bases):
            yield cell_terms, small_cells


def _extend_basis(
    basis: dict[Hashable, LinearTerms], vectors: Iterable[LinearTerms]
) -> bool:
    """Extend ``basis`` in place with vectors outside its span and return whether it grew."""
    initial_rank = len(basis)
    for terms in map(dict, vectors):
        for pivot, basis_vector in basis.items():
            if pivot in terms:
                _eliminate(terms, pivot, basis_vector)
        if terms:
            basis[min(terms)] = terms
    return len(basis) > initial_rank


def _sort_cells_by_size(rows: pa.Table) -> tuple[list[Cell], set[Cell]]:
    """Return the cells in publication order (largest first) and the set of small cells."""
    rows_by_cell = {tuple(row["cell"]): row for row in rows.to_pylist()}
    cells = sorted(
        rows_by_cell, key=lambda cell: (-rows_by_cell[cell]["patients"], repr(cell))
    )
    return cells, {cell for cell in cells if rows_by_cell[cell]["small"]}


def _build_cell_sum_terms(cells: Sequence[Cell]) -> dict[Cell, LinearTerms]:
    cell_terms: dict[Cell, LinearTerms] = {cell: {} for cell in cells}
    for var, leaf_cell in enumerate(cell for cell in cells if None not in cell):
        for rollup_cell in product(*((value, None) for value in leaf_cell)):
            if rollup_cell in cell_terms:
                cell_terms[rollup_cell][var] = 1
    return cell_terms


def _eliminate(target: LinearTerms, pivot: Hashable, terms: LinearTerms) -> None:
    """Eliminate ``pivot`` from ``target`` in place by subtracting a multiple of ``terms``."""
    factor = target[pivot] * pow(terms[pivot], -1, PRIME) % PRIME
    for var, coeff in terms.items():
        if new_coeff := (target.pop(var, 0) - factor * coeff) % PRIME:
            target[var] = new_coeff


def _are_proportional(left: LinearTerms, right: LinearTerms) -> bool:
    if left.keys() != right.keys():
        return False
    pivot = next(iter(left))
    determinants = (left[var] * right[pivot] - right[var] * left[pivot] for var in left)
    return all(det % PRIME == 0 for det in determinants)


def _hmac_sha256(secret: bytes, purpose: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of ``purpose:patient``."""
    key = secret if len(secret) <= HMAC_BLOCK_BYTES else hashlib.sha256(secret).digest()
    padded_key = key.ljust(HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = F.concat(F.lit(f"{purpose}:"), F.col(PATIENT_KEY)).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )
