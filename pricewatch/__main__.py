"""Command line: run one report or job over a folder of input tables.

    python -m pricewatch list
    python -m pricewatch run <name> <base_dir> [--out <folder>] [--show N]
    python -m pricewatch crawl <base_dir> <out_dir>
    python -m pricewatch register <base_dir> <warehouse>
"""

from __future__ import annotations

import argparse
import inspect

from pricewatch import queries as Q

# Functions of (spark, base_dir) in the catalogue, by name.
CATALOGUE = {
    name: fn for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_") and name != "register_price_tables"
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricewatch")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(CATALOGUE))
    run.add_argument("base_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    crawl = sub.add_parser("crawl")
    crawl.add_argument("base_dir")
    crawl.add_argument("out_dir")
    reg = sub.add_parser("register")
    reg.add_argument("base_dir")
    reg.add_argument("warehouse")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(CATALOGUE):
            print(name)
        return

    from pricewatch.session import build_session

    spark = build_session(args.master)
    if args.cmd == "run":
        df = CATALOGUE[args.name](spark, args.base_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "crawl":
        from pricewatch.plans.crawl import run_crawl_job

        print(run_crawl_job(spark, args.base_dir, args.out_dir))
    elif args.cmd == "register":
        from pricewatch.plans.register import register_snapshots
        from pricewatch.sources.tables import Tables

        t = Tables(spark, args.base_dir)
        register_snapshots(spark, t.snapshot_files, t.product_lines, args.warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
